"""Recipe, modifier and ingredient reports.

Topping lists are comma-separated id texts; :func:`tavola.functions.columns.id_list`
parses them (non-integer entries fail the job).  The catalogue tables
(names, recipes, toppings) are small and broadcast.  Pizza-level work is
split by what it depends on: a label's parts depend on one list text each,
an ingredient bag on (recipe minus exclusions) and on the extras text.  Each
part is worked out once per distinct key - far fewer keys than pizzas - and
totals carry a pizza count per key as weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import columns as C
from tavola.operators.cleaning import delivered
from tavola.operators.joins import left_join_spreading_nulls
from tavola.plans.sql_fragments import ITEMS_CTE, TRIPS_CTE, with_cleaned
from tavola.sources import store
from tavola.sources.tables import Tables

def recipe_sets(recipes: DataFrame) -> DataFrame:
    """One row per pizza_id: the distinct topping ids of all its recipe rows."""
    return recipes.groupBy("pizza_id").agg(
        F.array_distinct(F.flatten(F.collect_list(C.id_list("toppings")))).alias("recipe")
    )


def recipe_ingredients(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per recipe entry whose pizza and topping are both known."""
    return (
        recipes.join(names, "pizza_id", "inner")
        .select("pizza_name", F.explode(C.id_list("toppings")).alias("topping_id"))
        .join(toppings, "topping_id", "inner")
        .select("pizza_name", "topping_name")
    )


def _ids_sql(column: str) -> str:
    return (
        f"(CASE WHEN {column} IS NULL OR {column} = '' THEN []::BIGINT[] ELSE "
        f"list_transform(string_split({column}, ','), lambda x: CAST(trim(x) AS BIGINT)) END)"
    )


RECIPE_INGREDIENTS_SQL = f"""
SELECT n.pizza_name, t.topping_name FROM (
  SELECT pizza_id, unnest({_ids_sql('toppings')}) AS topping_id FROM pizza_recipes) r
JOIN pizza_names n ON r.pizza_id = n.pizza_id JOIN pizza_toppings t ON r.topping_id = t.topping_id"""


def recipe_summaries(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Standard toppings per pizza name, joined with ',' in topping-id order.

    Each recipe row contributes its distinct known ids, so a topping listed in
    two overlapping rows of one pizza appears twice; NULL when none is known.
    """
    return (
        recipes.join(names, "pizza_id", "inner")
        .select("pizza_name", F.explode_outer(F.array_distinct(C.id_list("toppings"))).alias("topping_id"))
        .join(toppings, "topping_id", "left")
        .groupBy("pizza_name")
        .agg(F.expr("listagg(topping_name, ',') WITHIN GROUP (ORDER BY topping_id)").alias("standard_toppings"))
    )


RECIPE_SUMMARIES_SQL = f"""
WITH r AS (SELECT n.pizza_name, unnest(CASE WHEN len(d) = 0 THEN [NULL::BIGINT] ELSE d END) AS topping_id
           FROM (SELECT pizza_id, list_distinct({_ids_sql('toppings')}) AS d FROM pizza_recipes) x
           JOIN pizza_names n ON x.pizza_id = n.pizza_id)
SELECT r.pizza_name, string_agg(t.topping_name, ',' ORDER BY t.topping_id) AS standard_toppings
FROM r LEFT JOIN pizza_toppings t ON r.topping_id = t.topping_id GROUP BY 1"""


def modifier_counts(items: DataFrame, toppings: DataFrame, column: str) -> DataFrame:
    """Entries of ``column`` (extras or exclusions) per known topping name, repeats counted.

    Pizzas are first counted per distinct list text, so the explode works on
    list texts, not on every pizza.
    """
    per_text = items.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("pizzas"))
    return (
        per_text.select("pizzas", F.explode(C.id_list(column)).alias("topping_id"))
        .join(toppings, "topping_id", "inner")
        .groupBy("topping_name")
        .agg(F.sum("pizzas").alias("times"))
    )


def _top_one(counts: DataFrame, alias: str) -> DataFrame:
    return (
        counts.orderBy(F.col("times").desc(), F.col("topping_name").asc())
        .limit(1)
        .select("topping_name", F.col("times").alias(alias))
    )


def top_extra(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """The topping most often added as an extra; ties to the smallest name."""
    return _top_one(modifier_counts(items, toppings, "extras"), "added_times")


def top_exclusion(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """The topping most often excluded; ties to the smallest name."""
    return _top_one(modifier_counts(items, toppings, "exclusions"), "excluded_times")


def _modifier_counts_sql(column: str) -> str:
    return f"""mc AS (
  SELECT t.topping_name, COUNT(*) AS times FROM (
    SELECT unnest({_ids_sql(column)}) AS topping_id FROM items) e
  JOIN pizza_toppings t ON e.topping_id = t.topping_id GROUP BY 1)"""


TOP_EXTRA_SQL = f"""WITH {ITEMS_CTE}, {_modifier_counts_sql('extras')}
SELECT topping_name, times AS added_times FROM mc ORDER BY times DESC, topping_name LIMIT 1"""
TOP_EXCLUSION_SQL = f"""WITH {ITEMS_CTE}, {_modifier_counts_sql('exclusions')}
SELECT topping_name, times AS excluded_times FROM mc ORDER BY times DESC, topping_name LIMIT 1"""


def top_n_toppings(items: DataFrame, toppings: DataFrame, n: int = 5) -> DataFrame:
    """The n most added and n most excluded topping names, ties broken by name."""
    both = modifier_counts(items, toppings, "extras").withColumn("kind", F.lit("extra")).unionByName(
        modifier_counts(items, toppings, "exclusions").withColumn("kind", F.lit("exclusion"))
    )
    order = Window.partitionBy("kind").orderBy(F.col("times").desc(), F.col("topping_name").asc())
    return (
        both.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= n)
        .select("kind", F.col("position").cast("int"), "topping_name", "times")
    )


TOP_N_TOPPINGS_SQL = f"""WITH {ITEMS_CTE},
x AS (SELECT 'extra' AS kind, unnest({_ids_sql('extras')}) AS topping_id FROM items
      UNION ALL SELECT 'exclusion', unnest({_ids_sql('exclusions')}) FROM items),
c AS (SELECT kind, t.topping_name, COUNT(*) AS times FROM x JOIN pizza_toppings t ON x.topping_id = t.topping_id
      GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY kind ORDER BY times DESC, topping_name) AS position FROM c)
SELECT kind, CAST(position AS INTEGER) AS position, topping_name, times FROM r WHERE position <= 5"""


def names_per_list(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per distinct exclusions or extras text: names of its distinct known ids in id order.

    Both columns go through one read of the pizzas, since a text means the same in either.
    """
    texts = items.select(F.explode(F.array("exclusions", "extras")).alias("text")).where("text is not null").distinct()
    return (
        texts.select("text", F.explode(F.array_distinct(C.id_list("text"))).alias("topping_id"))
        .join(toppings, "topping_id", "inner")
        .groupBy("text")
        .agg(F.expr("listagg(topping_name, ',') WITHIN GROUP (ORDER BY topping_id)").alias("names"))
    )


def item_labels(items: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """'Name[ - Exclude a,b][ - Extra c,d]' for every pizza whose pizza_id is named.

    The exclusion part depends only on the exclusions text and the extra part
    only on the extras text, so each is worked out once per distinct text
    (a small lookup the planner can broadcast) and joined to the pizzas;
    pizzas without a list are spread over many partitions instead of all
    landing on the NULL key.
    """
    label = F.concat_ws(
        "",
        F.col("pizza_name"),
        F.when(F.col("excluded").isNotNull(), F.concat(F.lit(" - Exclude "), F.col("excluded"))),
        F.when(F.col("added").isNotNull(), F.concat(F.lit(" - Extra "), F.col("added"))),
    )
    named = items.join(names, "pizza_id", "inner")
    lists = names_per_list(items, toppings)
    with_excluded = left_join_spreading_nulls(
        named, lists.withColumnsRenamed({"text": "exclusions", "names": "excluded"}), "exclusions", ["order_id"]
    )
    with_added = left_join_spreading_nulls(
        with_excluded, lists.withColumnsRenamed({"text": "extras", "names": "added"}), "extras", ["order_id"]
    )
    return with_added.select("order_id", "customer_id", label.alias("order_string"))


def _item_ids_cte() -> str:
    return "ii AS (SELECT *, ROW_NUMBER() OVER () AS item_id FROM items)"


ITEM_LABELS_SQL = f"""WITH {ITEMS_CTE}, {_item_ids_cte()},
x AS (SELECT item_id, 'x' AS kind, unnest(list_distinct({_ids_sql('exclusions')})) AS topping_id FROM ii
      UNION ALL SELECT item_id, 'e', unnest(list_distinct({_ids_sql('extras')})) FROM ii),
l AS (SELECT item_id,
             string_agg(CASE WHEN kind = 'x' THEN t.topping_name END, ',' ORDER BY t.topping_id) AS excluded,
             string_agg(CASE WHEN kind = 'e' THEN t.topping_name END, ',' ORDER BY t.topping_id) AS added
      FROM x JOIN pizza_toppings t ON x.topping_id = t.topping_id GROUP BY 1)
SELECT ii.order_id, ii.customer_id,
       n.pizza_name || COALESCE(' - Exclude ' || l.excluded, '') || COALESCE(' - Extra ' || l.added, '')
         AS order_string
FROM ii JOIN pizza_names n ON ii.pizza_id = n.pizza_id LEFT JOIN l ON ii.item_id = l.item_id"""


def _count_labels(bag: F.Column, sort_by: str = "label", separator: str = ",") -> F.Column:
    """'name' or 'cxname' for each distinct name in ``bag``, joined with ``separator``.

    Labels sort by their own text in code-point order ('2xEgg' before
    'Basil'), or by topping name with ``sort_by='name'``.
    """
    def label(n: F.Column) -> F.Column:
        count = F.size(F.filter(bag, lambda x: x == n))
        return F.when(count > 1, F.concat(count.cast("string"), F.lit("x"), n)).otherwise(n)

    if sort_by == "name":
        ordered = F.transform(F.array_sort(F.array_distinct(bag)), label)
    else:
        ordered = F.array_sort(F.transform(F.array_distinct(bag), label))
    return F.array_join(ordered, separator)


def _bags_by_configuration(
    items: DataFrame, recipes: DataFrame, toppings: DataFrame, how: str = "inner"
) -> DataFrame:
    """``bag``, the topping names on a pizza, per (pizza_id, exclusions, extras).

    Configurations without a known topping are left out, or have an empty bag
    with ``how="left"``.
    """
    keys = ["pizza_id", "exclusions", "extras"]
    entries = F.concat("remaining", C.id_list("extras"))
    explode = F.explode_outer if how == "left" else F.explode
    return (
        ingredient_bag_recipe_part(items.select(*keys).distinct(), recipes)
        .select(*keys, explode(entries).alias("topping_id"))
        .join(toppings, "topping_id", how)
        .groupBy(*keys)
        .agg(F.collect_list("topping_name").alias("bag"))
    )


def item_ingredient_lists(
    items: DataFrame,
    recipes: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
    sort_by: str = "label",
    name_separator: str = " - ",
    ingredient_separator: str = ",",
) -> DataFrame:
    """'Name - 2xa,b,c' per named pizza with a non-empty bag; labels in code-point order.

    A list depends only on (pizza_id, exclusions, extras), so it is worked out
    once per distinct combination and joined back to the pizzas. The bags are
    filled where the combinations already lie, without another shuffle.
    """
    keys = ["pizza_id", "exclusions", "extras"]
    bags = _bags_by_configuration(items, recipes, toppings)
    labels = _count_labels(F.col("bag"), sort_by, ingredient_separator)
    lists = bags.join(names, "pizza_id", "inner").select(
        *keys, F.concat(F.col("pizza_name"), F.lit(name_separator), labels).alias("ingredient_list")
    )
    return _join_null_safe(items, lists, keys, "inner").select(
        "order_id", "customer_id", "ingredient_list"
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL (list texts are often NULL)."""
    r = right.select(*[F.col(k).alias(f"__{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"__{k}" for k in keys])


def _bag_sql(source: str) -> str:
    return f"""rs AS (SELECT pizza_id, list_distinct(flatten(list({_ids_sql('toppings')}))) AS recipe
        FROM pizza_recipes GROUP BY 1),
b AS (SELECT s.*, list_concat(
          list_filter(COALESCE(rs.recipe, []::BIGINT[]), lambda x: NOT list_contains({_ids_sql('s.exclusions')}, x)),
          {_ids_sql('s.extras')}) AS bag
      FROM {source} s LEFT JOIN rs ON s.pizza_id = rs.pizza_id)"""


ITEM_INGREDIENT_LISTS_SQL = f"""WITH {ITEMS_CTE}, {_item_ids_cte()}, {_bag_sql('ii')},
e AS (SELECT b.item_id, t.topping_name, COUNT(*) AS c FROM (SELECT item_id, unnest(bag) AS topping_id FROM b) u
      JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY 1, 2),
l AS (SELECT item_id, string_agg(lbl, ',' ORDER BY lbl) AS labels FROM (
        SELECT item_id, CASE WHEN c > 1 THEN CAST(c AS VARCHAR) || 'x' || topping_name ELSE topping_name END AS lbl
        FROM e) z GROUP BY 1)
SELECT ii.order_id, ii.customer_id, n.pizza_name || ' - ' || l.labels AS ingredient_list
FROM ii JOIN pizza_names n ON ii.pizza_id = n.pizza_id JOIN l ON ii.item_id = l.item_id""".replace(
    "SELECT b.item_id", "SELECT u.item_id"
)


def kitchen_tickets(
    items: DataFrame,
    recipes: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
    name_separator: str = ": ",
    ingredient_separator: str = ", ",
) -> DataFrame:
    """One ticket per order: a line per pizza with its ingredients by name, doubled ones marked.

    A pizza without known toppings is a line with its name alone. Pizzas
    missing from ``names`` have no line and are counted in ``unknown_pizzas``.
    Lines are worked out once per distinct pizza configuration.
    """
    keys = ["pizza_id", "exclusions", "extras"]
    labels = _count_labels(F.col("bag"), "name", ingredient_separator)
    line = F.concat("pizza_name", F.when(F.size("bag") > 0, F.concat(F.lit(name_separator), labels)).otherwise(""))
    lines = (
        _bags_by_configuration(items, recipes, toppings, "left").join(names, "pizza_id", "inner")
        .groupBy(*keys).agg(F.collect_list(line).alias("lines"))
    )
    ticket = F.array_sort(F.flatten(F.collect_list("lines")))
    return (
        _join_null_safe(items, lines, keys)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("pizzas"),
            F.count_if(F.col("lines").isNull()).alias("unknown_pizzas"),
            F.when(F.size(ticket) > 0, F.array_join(ticket, "\n")).alias("ticket"),
        )
    )


KITCHEN_TICKETS_SQL = f"""WITH {ITEMS_CTE}, {_item_ids_cte()}, {_bag_sql('ii')},
e AS (SELECT u.item_id, t.topping_name, COUNT(*) AS c FROM (SELECT item_id, unnest(bag) AS topping_id FROM b) u
      JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY 1, 2),
l AS (SELECT item_id, string_agg(CASE WHEN c > 1 THEN CAST(c AS VARCHAR) || 'x' ELSE '' END || topping_name, ', '
                                 ORDER BY topping_name) AS labels FROM e GROUP BY 1),
n AS (SELECT ii.item_id, n.pizza_name || COALESCE(': ' || l.labels, '') AS line
      FROM ii JOIN pizza_names n ON ii.pizza_id = n.pizza_id LEFT JOIN l ON ii.item_id = l.item_id)
SELECT ii.order_id, COUNT(DISTINCT ii.item_id) AS pizzas, COUNT(*) FILTER (WHERE n.item_id IS NULL) AS unknown_pizzas,
       string_agg(n.line, chr(10) ORDER BY n.line) AS ticket
FROM ii LEFT JOIN n ON ii.item_id = n.item_id GROUP BY 1"""


def _delivered_items(items: DataFrame, trips: DataFrame) -> DataFrame:
    return items.join(delivered(trips).select("order_id"), "order_id", "left_semi")


def _usage_entries(pizzas: DataFrame, recipes: DataFrame, toppings: DataFrame, keys: list[str]) -> DataFrame:
    """Bag entries per ``keys`` and topping name.

    A bag is (recipe set - excluded ids) plus every extra. The pizzas are read
    once: equal bags are counted together, then their entries per topping id,
    and only those few counts meet the topping names.
    """
    bags = pizzas.groupBy(*keys, "pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("pizzas"))
    per_id = (
        ingredient_bag_recipe_part(bags, recipes)
        .select(*keys, "pizzas", F.explode(F.concat("remaining", C.id_list("extras"))).alias("topping_id"))
        .groupBy(*keys, "topping_id")
        .agg(F.sum("pizzas").alias("entries"))
    )
    return per_id.join(toppings, "topping_id", "inner").groupBy(*keys, "topping_name").agg(
        F.sum("entries").alias("entries")
    )


def ingredient_bag_recipe_part(groups: DataFrame, recipes: DataFrame) -> DataFrame:
    """Adds ``remaining``: the pizza's recipe set minus its excluded ids."""
    empty = F.array().cast("array<bigint>")
    remaining = F.array_except(F.coalesce(F.col("recipe"), empty), C.id_list("exclusions"))
    return groups.join(recipe_sets(recipes), "pizza_id", "left").withColumn("remaining", remaining).drop("recipe")


def ingredient_usage(items: DataFrame, trips: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Total entries of each topping name over the bags of delivered pizzas."""
    return _usage_entries(_delivered_items(items, trips), recipes, toppings, []).select(
        F.col("topping_name").alias("ingredient_name"), F.col("entries").alias("ingredient_usage_count")
    )


_DELIVERED_ITEMS_CTE = "di AS (SELECT i.* FROM items i JOIN trips t ON i.order_id = t.order_id WHERE t.pickup_time IS NOT NULL)"

INGREDIENT_USAGE_SQL = f"""WITH {ITEMS_CTE}, {TRIPS_CTE}, {_DELIVERED_ITEMS_CTE}, {_bag_sql('di')}
SELECT t.topping_name AS ingredient_name, COUNT(*) AS ingredient_usage_count
FROM (SELECT unnest(bag) AS topping_id FROM b) u JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY 1"""


def ingredient_demand_by_day(
    items: DataFrame, trips: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Ingredient entries over delivered pizzas per order day."""
    dated = _delivered_items(items, trips).withColumn("order_date", F.to_date("order_time"))
    return _usage_entries(dated, recipes, toppings, ["order_date"]).select(
        "order_date", F.col("topping_name").alias("ingredient_name"), F.col("entries").alias("usage")
    )


INGREDIENT_DEMAND_BY_DAY_SQL = f"""WITH {ITEMS_CTE}, {TRIPS_CTE}, {_DELIVERED_ITEMS_CTE}, {_bag_sql('di')}
SELECT CAST(u.order_time AS DATE) AS order_date, t.topping_name AS ingredient_name, COUNT(*) AS usage
FROM (SELECT order_time, unnest(bag) AS topping_id FROM b) u
JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY 1, 2"""


def _pairs(sorted_ids: F.Column) -> F.Column:
    """All (a, b) with a before b in a sorted array of at least two ids."""
    n = F.size(sorted_ids)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice(sorted_ids, i + 1, n),
                lambda y: F.struct(F.element_at(sorted_ids, i).alias("a"), y.alias("b")),
            ),
        )
    )


def extra_pairs(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """Pizzas on which each pair of distinct known toppings was added together as extras.

    Pairs are formed inside each distinct extras list (at most 190 for the
    longest 20-entry list) and weighted by how many pizzas carry that list.
    """
    per_text = items.where(F.col("extras").isNotNull()).groupBy("extras").agg(F.count(F.lit(1)).alias("pizzas"))
    known = (
        per_text.select("extras", "pizzas", F.explode(F.array_distinct(C.id_list("extras"))).alias("topping_id"))
        .join(toppings.select("topping_id"), "topping_id", "left_semi")
        .groupBy("extras", "pizzas")
        .agg(F.array_sort(F.collect_list("topping_id")).alias("ids"))
        .where(F.size("ids") >= 2)
    )
    return (
        known.select("pizzas", F.explode(_pairs(F.col("ids"))).alias("p"))
        .groupBy(F.col("p.a").alias("topping_id_a"), F.col("p.b").alias("topping_id_b"))
        .agg(F.sum("pizzas").alias("pizzas"))
    )


EXTRA_PAIRS_SQL = f"""WITH {ITEMS_CTE}, {_item_ids_cte()},
k AS (SELECT DISTINCT ii.item_id, u.topping_id FROM (
        SELECT item_id, unnest({_ids_sql('extras')}) AS topping_id FROM ii) u
      JOIN ii ON ii.item_id = u.item_id JOIN pizza_toppings t ON u.topping_id = t.topping_id)
SELECT a.topping_id AS topping_id_a, b.topping_id AS topping_id_b, COUNT(*) AS pizzas
FROM k a JOIN k b ON a.item_id = b.item_id AND a.topping_id < b.topping_id GROUP BY 1, 2"""


def topping_stock_levels(
    items: DataFrame, trips: DataFrame, recipes: DataFrame, toppings: DataFrame, limit_share: float = 1.5
) -> DataFrame:
    """Stock of each ingredient day by day under daily deliveries and limited storage.

    The daily refill is the mean use, rounded up, and the limit ``limit_share``
    times that. Stock starts at the limit; what it can't cover is ``missing``
    and not made up for. An ingredient's days follow one after the other in one
    row, which is no longer than the calendar.
    """
    demand = store.materialize(ingredient_demand_by_day(items, trips, recipes, toppings))
    first, last = demand.agg(F.min("order_date"), F.max("order_date")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    by_day = F.map_from_entries(F.collect_list(F.struct("order_date", "usage")))
    refill = F.ceil(F.sum("usage") / F.size(calendar))
    rules = demand.groupBy("ingredient_name").agg(by_day.alias("by_day"), refill.alias("refill")).withColumn(
        "limit", F.ceil(F.col("refill") * F.lit(limit_share))
    )

    def next_day(days: F.Column, date: F.Column) -> F.Column:
        evening = F.coalesce(F.get(days, F.size(days) - 1)["stock"], F.col("limit"))
        refilled = F.least(F.col("refill"), F.col("limit") - evening)
        used = F.coalesce(F.element_at("by_day", date), F.lit(0))
        left = evening + refilled - used
        day = F.struct(
            date.alias("order_date"), refilled.cast("bigint").alias("refilled"), used.cast("bigint").alias("used"),
            F.greatest(-left, F.lit(0)).cast("bigint").alias("missing"),
            F.greatest(left, F.lit(0)).cast("bigint").alias("stock"),
        )
        return F.concat(days, F.array(day))

    none = F.array().cast("array<struct<order_date:date,refilled:bigint,used:bigint,missing:bigint,stock:bigint>>")
    return rules.select("ingredient_name", F.inline(F.aggregate(calendar, none, next_day)))


TOPPING_STOCK_LEVELS_SQL = f"""WITH RECURSIVE {ITEMS_CTE}, {TRIPS_CTE}, {_DELIVERED_ITEMS_CTE}, {_bag_sql('di')},
d AS (SELECT CAST(u.order_time AS DATE) AS day, t.topping_name AS name, COUNT(*) AS used
      FROM (SELECT order_time, unnest(bag) AS topping_id FROM b) u JOIN pizza_toppings t USING (topping_id) GROUP BY 1, 2),
k AS (SELECT MIN(day) AS first, MAX(day) AS last FROM d),
p AS (SELECT name, CAST(ceil(SUM(used) / (ANY_VALUE(last - first) + 1)) AS BIGINT) AS refill FROM d, k GROUP BY 1),
s AS (SELECT name, refill, CAST(ceil(1.5 * refill) AS BIGINT) AS cap, first - 1 AS day, CAST(0 AS BIGINT) AS refilled,
             CAST(0 AS BIGINT) AS used, CAST(0 AS BIGINT) AS missing, CAST(ceil(1.5 * refill) AS BIGINT) AS stock FROM p, k
      UNION ALL
      SELECT s.name, refill, cap, s.day + 1, least(refill, cap - stock), COALESCE(d.used, 0),
             greatest(COALESCE(d.used, 0) - stock - least(refill, cap - stock), 0),
             greatest(stock + least(refill, cap - stock) - COALESCE(d.used, 0), 0)
      FROM s JOIN k ON s.day < last LEFT JOIN d ON d.name = s.name AND d.day = s.day + 1)
SELECT name AS ingredient_name, day AS order_date, refilled, used, missing, stock FROM s, k WHERE day >= first"""


def new_pizza_ideas(items: DataFrame, recipes: DataFrame, toppings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` topping combinations that most pizzas were changed into and that no recipe offers.

    A combination is the set of known toppings on a pizza, worked out once per
    distinct configuration. Ties go to the smaller list of ids. Customers are
    told apart only for the combinations that are returned.
    """
    keys = ["pizza_id", "exclusions", "extras"]
    topping = F.struct("topping_id", "topping_name")
    configurations = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("pizzas")).join(recipes, "pizza_id", "left_semi")
    built = (
        ingredient_bag_recipe_part(configurations, recipes)
        .select(*keys, "pizzas", F.explode(F.concat("remaining", C.id_list("extras"))).alias("topping_id"))
        .join(toppings, "topping_id").groupBy(*keys, "pizzas").agg(F.array_sort(F.collect_set(topping)).alias("toppings"))
    )
    offered = (
        recipe_sets(recipes).select("pizza_id", F.explode("recipe").alias("topping_id")).join(toppings, "topping_id")
        .groupBy("pizza_id").agg(F.array_sort(F.collect_set(topping)).alias("toppings"))
    )
    order = [F.col("pizzas").desc(), F.col("toppings.topping_id")]
    best = (
        built.join(offered, "toppings", "left_anti").groupBy("toppings").agg(F.sum("pizzas").alias("pizzas"))
        .orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )
    chosen = built.drop("pizzas").join(F.broadcast(best), "toppings")
    return (
        _join_null_safe(items.select(*keys, "customer_id"), F.broadcast(chosen), keys, "inner")
        .groupBy("rank", "toppings", "pizzas").agg(F.count_distinct("customer_id").alias("customers"))
        .select("rank", F.col("toppings.topping_id").alias("topping_ids"), F.col("toppings.topping_name").alias("topping_names"), "pizzas", "customers")
        .orderBy("rank")
    )


NEW_PIZZA_IDEAS_SQL = f"""WITH {ITEMS_CTE}, {_item_ids_cte()}, {_bag_sql('ii')},
c AS (SELECT u.item_id, list_sort(list_distinct(list(u.topping_id))) AS ids
      FROM (SELECT item_id, unnest(bag) AS topping_id FROM b) u JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY 1),
o AS (SELECT list_sort(list_distinct(list(u.topping_id))) AS ids
      FROM (SELECT pizza_id, unnest({_ids_sql('toppings')}) AS topping_id FROM pizza_recipes) u
      JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY u.pizza_id),
g AS (SELECT c.ids, COUNT(*) AS pizzas, COUNT(DISTINCT ii.customer_id) AS customers FROM c JOIN ii ON c.item_id = ii.item_id
      WHERE ii.pizza_id IN (SELECT pizza_id FROM pizza_recipes) AND c.ids NOT IN (SELECT ids FROM o) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pizzas DESC, ids) AS INTEGER) AS rank, ids AS topping_ids,
       (SELECT list(topping_name ORDER BY topping_id) FROM pizza_toppings WHERE list_contains(ids, topping_id)) AS topping_names,
       pizzas, customers FROM g ORDER BY rank LIMIT 20"""


# Jobs over a table folder ---------------------------------------------------


def recipe_ingredients_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return recipe_ingredients(t.recipes, t.names, t.toppings)


def recipe_summaries_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return recipe_summaries(t.recipes, t.names, t.toppings)


def top_extra_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_extra(t.items, t.toppings)


def top_exclusion_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_exclusion(t.items, t.toppings)


def top_n_toppings_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_n_toppings(t.items, t.toppings)


def item_labels_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return item_labels(t.items, t.names, t.toppings)


def item_ingredient_lists_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return item_ingredient_lists(t.items, t.recipes, t.names, t.toppings)


def kitchen_tickets_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kitchen_tickets(t.items, t.recipes, t.names, t.toppings)


def ingredient_usage_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredient_usage(t.items, t.trips, t.recipes, t.toppings)


def ingredient_demand_by_day_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredient_demand_by_day(t.items, t.trips, t.recipes, t.toppings)


def extra_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return extra_pairs(t.items, t.toppings)


def topping_stock_levels_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return topping_stock_levels(t.items, t.trips, t.recipes, t.toppings)


def new_pizza_ideas_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return new_pizza_ideas(t.items, t.recipes, t.toppings)
