"""Reference SQL, one file per computed table, stating in plain SQL over the
raw tables what the corresponding Spark job returns.  The tests run these
with DuckDB over the same parquet files and compare the results.

Files starting with an underscore are shared fragments (common table
expressions); a line `-- use: <fragment>` inside a WITH list is replaced by
that fragment's text.
"""

from __future__ import annotations

import re
from importlib import resources

_USE = re.compile(r"^\s*-- use: (\w+)\s*$", re.M)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    seen: set[str] = set()

    def expand(text: str) -> str:
        def sub(m: re.Match) -> str:
            frag = m.group(1)
            if frag in seen:
                return ""
            seen.add(frag)
            return expand(_text("_" + frag)).rstrip() + ","
        return _USE.sub(sub, text)

    return expand(_text(name))


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
