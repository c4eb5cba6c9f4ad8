"""Reference SQL for the queries whose result plain SQL over the landed tables can state.

Each ``.sql`` file beside the query's code computes what the query returns;
the tests run it on DuckDB over the same tables and compare. ``{name}`` in a file
stands for the staged models in ``name.txt``, which many of them start with.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``*.sql`` file shipped with the operators."""
    texts = {item.name: item.read_text() for item in resources.files("settlewise.operators.sql").iterdir()
             if item.name.endswith((".sql", ".txt"))}
    models = {name[:-4]: text.rstrip() for name, text in texts.items() if name.endswith(".txt")}
    out = {}
    for name, text in texts.items():
        if name.endswith(".sql"):
            for model, sql in models.items():
                text = text.replace(f"{{{model}}}", sql)
            out[name[:-4]] = text
    return out
