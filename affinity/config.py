"""Thresholds of an affinity run, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field

# Category values that stand for "no category" once trimmed and lower-cased.
PLACEHOLDERS = ("true", "false", "null", "none", "nan", "undefined", "unknown", "n/a", "-", "")

# (min_support, min_confidence) steps tried in order until a step yields a rule.
LADDER = ((0.001, 0.10), (0.0005, 0.05), (0.0001, 0.05))


@dataclass(frozen=True)
class AffinityConfig:
    """Every tunable of the run, with the defaults of the original analysis.

    Boundaries: a category is kept with ``>= min_users`` watchers, a watcher is an
    outlier with ``> cutoff`` categories, a category is dominant with a share
    ``> max_share`` (of all baskets; its watchers are counted among those baskets, or with
    ``dominant_by="all_watchers"`` before outliers are dropped), a basket is kept with ``>= min_items`` categories, a rule is a
    quality rule with ``lift >= min_lift`` and ``support_count >= min_count``.
    """

    user_col: str = "hash_watcher_id"
    item_col: str = "category_name"
    placeholders: tuple[str, ...] = PLACEHOLDERS
    pattern: str = "^[a-z]"
    min_length: int = 3
    fill_value: str = "Unknown"
    min_users: int = 50
    quantile: float = 0.99
    relative_error: float = 0.0
    max_share: float = 0.70
    dominant_by: str = "baskets"
    min_items: int = 2
    train_fraction: float = 0.8
    seed: int = 42
    split_method: str = "hash"
    ladder: tuple[tuple[float, float], ...] = LADDER
    min_lift: float = 1.2
    min_count: int = 30
    k: int = 10
    max_broadcast_rules: int = 500_000
    fpgrowth_partitions: int | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        if not self.ladder:
            raise ValueError("ladder needs at least one (min_support, min_confidence) step")
        for s, c in self.ladder:
            if not (0 < s <= 1 and 0 <= c <= 1):
                raise ValueError(f"bad ladder step {(s, c)}")
        if not 0 < self.quantile <= 1:
            raise ValueError("quantile must be in (0, 1]")
        if not 0 < self.train_fraction < 1:
            raise ValueError("train_fraction must be in (0, 1)")
        if self.split_method not in ("hash", "random"):
            raise ValueError("split_method is 'hash' or 'random'")
        if self.dominant_by not in ("baskets", "all_watchers"):
            raise ValueError("dominant_by is 'baskets' or 'all_watchers'")
        if self.min_items < 1 or self.min_length < 0 or self.min_users < 1:
            raise ValueError("min_items, min_users must be positive and min_length non-negative")

    def fingerprint(self) -> str:
        """Stable text of every field that changes results, for naming stored runs."""
        parts = [
            self.user_col, self.item_col, "|".join(self.placeholders), self.pattern,
            self.min_length, self.fill_value, self.min_users, self.quantile, self.relative_error,
            self.max_share, self.dominant_by, self.min_items, self.train_fraction, self.seed, self.split_method,
            self.ladder, self.min_lift, self.min_count, self.k,
        ]
        return repr(parts)
