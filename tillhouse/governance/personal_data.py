"""Measure scan policy coverage of potential PII columns, using file headers only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names matching this pattern are treated as potential PII.
PII_COLUMN_PATTERN = "email|phone|address|birth|postcode|card_last4"


@dataclass(frozen=True)
class ScanPolicy:
    """Scope of a PII scan: the folders in ``include`` (all if None), except those in ``exclude``."""

    name: str
    include: tuple[str, ...] | None = None
    exclude: tuple[str, ...] = ()

    def scans(self, folder: Column) -> Column:
        """Check whether the policy covers ``folder``."""
        included = (
            F.lit(True) if self.include is None else folder.isin(list(self.include))
        )
        return included & ~folder.isin(list(self.exclude))


POLICIES = (
    ScanPolicy("v1", include=("exports",)),
    ScanPolicy("v2", include=("exports", "corrections")),
    ScanPolicy("v3", exclude=("sandbox",)),
)


def _build_csv_catalog(files: DataFrame) -> DataFrame:
    header = F.split(F.regexp_extract("content", r"\A([^\n]*?)\r?(?:\n|\z)", 1), ",")
    return files.filter(
        F.col("path").contains("/") & F.col("path").endswith(".csv")
    ).select(
        "path",
        F.substring_index("path", "/", 1).alias("folder"),
        F.filter(header, lambda name: name.rlike(PII_COLUMN_PATTERN)).alias("personal"),
    )


def _explode_by_policy(df: DataFrame, policies: Sequence[ScanPolicy]) -> DataFrame:
    coverage = [
        F.struct(
            F.lit(p.name).alias("policy"), p.scans(F.col("folder")).alias("scanned")
        )
        for p in policies
    ]
    return df.select("*", F.inline(F.array(*coverage)))


def summarize_scan_coverage(
    files: DataFrame, policies: Sequence[ScanPolicy] = POLICIES
) -> DataFrame:
    """Count CSV files and the potential PII columns scanned or missed, per policy and folder."""
    counts = [F.count("*").alias("files"), F.sum(F.size("personal")).alias("found")]
    folder_stats = _build_csv_catalog(files).groupBy("folder").agg(*counts)
    is_scanned = F.col("scanned")
    pii_count = F.col("found")
    return _explode_by_policy(folder_stats, policies).select(
        "policy",
        "folder",
        "scanned",
        "files",
        F.when(is_scanned, pii_count).otherwise(0).alias("personal_scanned"),
        F.when(is_scanned, 0).otherwise(pii_count).alias("personal_missed"),
    )


def find_unscanned_columns(
    files: DataFrame, policies: Sequence[ScanPolicy] = POLICIES
) -> DataFrame:
    """Return the potential PII columns that each policy would miss, with their file paths."""
    unscanned_files = _explode_by_policy(_build_csv_catalog(files), policies).filter(
        ~F.col("scanned")
    )
    return unscanned_files.select(
        "policy", "path", F.explode("personal").alias("column_name")
    )
