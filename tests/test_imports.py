"""Every module imports without a running Spark session."""

from __future__ import annotations

import pkgutil
import subprocess
import sys

import tavola


def test_modules_import_without_spark():
    names = [m.name for m in pkgutil.walk_packages(tavola.__path__, "tavola.") if m.name != "tavola.__main__"]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    result = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr[-2000:]
    assert len(names) > 20
