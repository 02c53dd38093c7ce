"""Contract validation: named boolean rules turned into a reasons array."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_failures(rules: Mapping[str, Column]) -> Column:
    """Sorted names of the rules that do not hold; a null rule counts as broken."""
    flags = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name))
             for name, rule in sorted(rules.items())]
    return F.array_sort(F.array_compact(F.array(*flags)))


def apply_contract(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reasons`` (sorted broken rule names) and ``valid`` (no reasons)."""
    return (df.withColumn("reasons", rule_failures(rules))
              .withColumn("valid", F.size("reasons") == 0))
