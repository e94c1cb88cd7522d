"""Find categories that go together in a viewing log and recommend from them, on Spark."""

from affinity.config import AffinityConfig, LADDER, PLACEHOLDERS

__all__ = ["AffinityConfig", "LADDER", "PLACEHOLDERS"]
