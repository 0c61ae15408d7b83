"""Loading the report's inputs from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from searchcredit.operators.domains import engine_domains
from searchcredit.operators.journeys import visitor_hits
from searchcredit.sources.tables import read_table, scan_hits

HIT_TABLE = "hit_log"
ENGINE_TABLE = "search_engines"
RULE_TABLE = "suffix_rules"
NOTICE_TABLE = "file_arrivals"


@dataclass
class ReportInputs:
    """Raw hits plus the engine registry and suffix rules."""

    hits: DataFrame
    engines: DataFrame
    rules: DataFrame

    @cached_property
    def domains(self) -> list[str]:
        return engine_domains(self.engines)

    @cached_property
    def typed(self) -> DataFrame:
        return scan_hits(self.hits)

    def visitors(self, *keep: str) -> DataFrame:
        """Typed hits with visitor key, time and both flags, plus ``keep`` columns."""
        return visitor_hits(self.typed, self.domains, *keep)


def load_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    return ReportInputs(
        hits=read_table(spark, data_dir, HIT_TABLE),
        engines=read_table(spark, data_dir, ENGINE_TABLE),
        rules=read_table(spark, data_dir, RULE_TABLE),
    )
