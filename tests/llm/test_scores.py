"""Learned scores on held-out rows, and mixtures against a plain computation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.llm import language, mixing, toxicity

#: Made-up vocabularies, one per class or language.
PLAIN = [a + b + c for a in "bcdfg" for b in "aeou" for c in ("lan", "rim", "tos")]
INSULTS = ["grobnik", "snarfel", "wuzzard"]


def labelled(spark, n: int = 400):
    draw = random.Random(7)
    rows = []
    for i in range(n):
        text = draw.choices(PLAIN, k=60)
        if i % 4 == 0:
            text[draw.randrange(60)] = draw.choice(INSULTS)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_and_disguised_texts(spark, odd_docs, no_docs):
    rows = labelled(spark)
    lexicon = toxicity.train(rows.select("doc_id", "text"), rows.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score(rows.where("doc_id >= 300"), lexicon).collect()
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored)
    scorer = toxicity.Scorer(lexicon)
    assert scorer.score("what a GR0BNIK") > 0.5 and scorer.score("what a grоbnіk") > 0.5
    assert scorer.score("what a lovely day") < 0.5
    excused = toxicity.Scorer(toxicity.Lexicon(lexicon.weights, ("grobnik flower",), lexicon.slope, lexicon.offset))
    assert excused.score("a grobnik flower") < 0.5 < excused.score("a grobnik")
    assert toxicity.drop_toxic(odd_docs, lexicon).count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, lexicon).columns == no_docs.columns
    assert toxicity.drop_toxic(no_docs, lexicon).collect() == []
    empty = toxicity.train(no_docs, rows.limit(0).select("doc_id", "toxic"))
    assert toxicity.Scorer(empty).score("grobnik") < 0.5


@pytest.mark.parametrize("inside", ["\u0301", "\u200b", "\u00ad"], ids=["accent", "zero-width space", "soft hyphen"])
def test_characters_that_do_not_show_are_dropped(inside):
    assert toxicity.fold(f"gro{inside}bnik") == toxicity.fold("grobnik")


def test_matches_outside_exceptions_agree_with_a_plain_search():
    draw = random.Random(9)
    weights, exceptions = {" grob": 1.0, " wuz ": 2.0, " wuz grob ": 4.0}, ("wuz tree", "old grobnik", "grob wuz wuz")
    scorer = toxicity.Scorer(toxicity.Lexicon(weights, exceptions))

    def places(text, entry):
        return [(at, at + len(entry)) for at in range(len(text)) if text.startswith(entry, at)]

    for _ in range(500):
        text = toxicity.fold(" ".join(draw.choices(["wuz", "tree", "old", "grobnik", "grob", "a"], k=12)))
        excused = [place for phrase in exceptions for place in places(text, toxicity.fold(phrase))]
        total = sum(
            weight for entry, weight in weights.items() for a, b in places(text, entry)
            if not any(x <= a and b <= y for x, y in excused)
        )
        assert scorer.weight(text) == pytest.approx(total / 12**0.5), text


def test_long_texts_with_many_exceptions_take_linear_time():
    scorer = toxicity.Scorer(toxicity.Lexicon({" grob": 1.0}, ("old grobnik",)))
    assert scorer.weight("old grobnik grobnik " * 250_000) > 0


def test_harmless_phrases_are_learned(spark):
    """Made-up clean texts in which one insult names a flower."""
    rows = labelled(spark)
    flowers = rows.where("doc_id % 80 = 1").withColumn("text", F.concat("text", F.lit(" wild wuzzard ")))
    rows = rows.join(flowers, "doc_id", "left_anti").union(flowers)
    lexicon = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert "wiid wuzzard" in lexicon.exceptions


def test_signs_without_letters_have_no_language():
    model = language.LanguageModel(["xx"], {}, np.zeros((0, 1)), {"a": 0}, np.zeros((1, 1)))
    identifier = language.Identifier(model)
    assert [identifier.identify(t)[0] for t in ("½ ²", "Ⅷ ①", "12 _", "a ½")] == ["und", "und", "und", "xx"]


def test_languages_that_tie_go_by_name():
    model = language.LanguageModel(["aa", "bb"], {"word": 0}, np.zeros((1, 2)), {}, np.zeros((0, 2)))
    assert language.Identifier(model).identify("word") == ("aa", 0.5)


def test_models_count_words_and_letter_groups(spark):
    """Made-up words; one has a letter beyond the first 65,536 characters of Unicode."""
    texts = {"xx": ["ab ab abc", "a \U00010400b"], "yy": ["ab cd", "ab abc a", None, "1"]}
    docs = spark.createDataFrame(
        [(i, text, lang) for i, (lang, text) in enumerate((k, t) for k, ts in texts.items() for t in ts)],
        "doc_id long, text string, lang string",
    )
    model = language.train(docs)
    counts = {lang: Counter(w for t in ts for w in language.WORDS.findall((t or "").lower())) for lang, ts in texts.items()}
    letters = {
        lang: sum((Counter({g: n * k for g, k in Counter(language.groups(w, size)).items()})
                   for w, n in c.items() for size in range(1, language.LONGEST_GROUP + 1)), Counter())
        for lang, c in counts.items()
    }
    for found, table, plain, least in (
        (model.words, model.word_table, counts, 3), (model.letter_groups, model.group_table, letters, 5)
    ):
        totals = plain["xx"] + plain["yy"]
        assert set(found) == {key for key, n in totals.items() if n >= least}
        for key, row in found.items():
            shares = [(plain[x][key] + 0.5) / (plain[x].total() + 0.5 * len(totals)) for x in ("xx", "yy")]
            assert table[row] == pytest.approx(np.log(shares))


def test_language_on_held_out_texts(spark, odd_docs, no_docs):
    draw = random.Random(8)
    sounds = {"xx": "aeiou", "yy": "åäöüy", "zz": "áéíóú"}
    rows = [
        (i, " ".join("".join(draw.choice("bdklmnrst") + draw.choice(v) for _ in range(3)) for _ in range(40)), lang)
        for i, (lang, v) in enumerate(item for item in sounds.items() for _ in range(60))
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 != 0"))
    found = {r.id: r.lang for r in language.identify(docs.where("doc_id % 4 = 0"), model).collect()}
    assert all(rows[i][2] == lang for i, lang in found.items())
    odd = language.identify(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and {r.lang for r in odd if r.id in (0, 1, 2)} == {"und"}
    assert language.identify(odd_docs, language.train(no_docs)).where("lang != 'und'").count() == 0


def share(given: float, room: list[float], weight: list[float]) -> list[float]:
    """Divides by weight, again and again, what the full ones leave."""
    got = [0.0] * len(room)
    for _ in range(100):
        left = given - sum(got)
        free = [i for i in range(len(room)) if got[i] < room[i]]
        if left < 1e-9 or not free:
            break
        total = sum(weight[i] for i in free)
        for i in free:
            got[i] = min(room[i], got[i] + left * weight[i] / total)
    return got


@pytest.mark.parametrize("total", [None, 500.0, 5000.0])
def test_budgets_fill_siblings_first(spark, total):
    sizes = {("a", "p"): 100, ("a", "q"): 10, ("b", "p"): 900, ("b", "q"): 50, ("c", "p"): 5}
    weights = {"top": {"a": 6, "b": 3, "c": 1}, "leaf": {"p": 1, "q": 1}}
    leaves = spark.createDataFrame([(*k, n) for k, n in sizes.items()], "top string, leaf string, tokens long")
    found = {(r.top, r.leaf): r.budget for r in mixing.leaf_budgets(leaves, ["top", "leaf"], weights, total, 2).collect()}
    tops = ["a", "b", "c"]
    room = [2 * sum(n for k, n in sizes.items() if k[0] == t) for t in tops]
    given = dict(zip(tops, share(min(total or sum(sizes.values()), sum(room)), room, [6, 3, 1]), strict=True))
    for top in tops:
        keys = [k for k in sizes if k[0] == top]
        for key, budget in zip(keys, share(given[top], [2 * sizes[k] for k in keys], [1.0] * len(keys)), strict=True):
            assert found[key] == pytest.approx(budget, abs=1e-3)


def test_mixture_meets_its_budgets(spark, odd_docs, no_docs):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.lit(40)).alias("text"),
        F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit(9).alias("copies"),
    )
    levels, weights = {"source": F.col("source")}, {"source": {"small": 0.3, "large": 0.7}}
    mixed = {r.source: r["count"] for r in mixing.mix(docs, levels, weights).groupBy("source").count().collect()}
    assert abs(mixed["small"] - 1500) <= 1 and abs(mixed["large"] - 3500) <= 1
    assert mixing.mix(docs, levels, weights).columns == docs.columns
    plan = mixing.add_copies(odd_docs.withColumns({"_whole": F.lit(1), "cut": F.lit(1)}), {"lang": F.col("lang")}, {})
    assert plan.count() == odd_docs.count()
    assert mixing.mix(no_docs, levels={"lang": F.col("lang")}, weights={}).count() == 0
