"""Reference SQL (DuckDB dialect) for results that plain SQL can state, used to test
the Spark jobs. Each query reads the Parquet tables registered as views under their
own names (``watch_log``, ``videos``, ...)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


_CHAIN_NAMES = ("valid", "pairs", "cat_counts", "rare_dropped", "user_counts", "hist", "cum", "cutoff",
                "outliers", "clean", "baskets_all", "n_all", "dominant", "kept", "split", "train", "test",
                "n_train", "watch_log")


def _chain_for(chain: str, tag: str) -> str:
    """The cleaning chain over ``wl_<tag>`` instead of ``watch_log``, with every name it
    defines suffixed by ``_<tag>``, so two chains can sit in one query."""
    import re
    pattern = re.compile(r"\b(" + "|".join(_CHAIN_NAMES) + r")\b")
    return pattern.sub(lambda m: "wl_" + tag if m.group(1) == "watch_log" else f"{m.group(1)}_{tag}", chain)


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, from the ``.sql`` files of this folder."""
    parts = {"-- @clean_chain": (_HERE / "_clean_chain.sql").read_text(),
             "-- @mine_chain": (_HERE / "_mine_chain.sql").read_text(),
             "-- @group_mine_chain": (_HERE / "_group_mine_chain.sql").read_text()}
    out = {}
    for f in sorted(_HERE.glob("*.sql")):
        if f.name.startswith("_"):
            continue
        body = f.read_text()
        for tag in ("first", "second"):
            body = body.replace(f"-- @clean_chain[{tag}]", _chain_for(parts["-- @clean_chain"], tag))
        for marker, text in parts.items():
            body = body.replace(marker, text)
        out[f.stem] = body
    return out
