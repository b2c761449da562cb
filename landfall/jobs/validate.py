"""Validate arrival records and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.analytics.quality import with_rule_violations
from landfall.filesystem import require_absent
from landfall.reporting import Report
from landfall.session import temporary_settings

# Allow more open writers than `verdict` partitions, or each task sorts its records before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def validate(raw_df: DataFrame, country_codes: DataFrame, output: str) -> Report:
    """Write each record unchanged to `output/verdict=valid` or `output/verdict=quarantine`.

    Both partitions are written in a single pass, so every record is in exactly one. Quarantined
    records list their `broken_rules`. Returns both tables and the record count per violated rule.
    """
    require_absent(raw_df.sparkSession, output)
    verdict = F.when(F.size("broken_rules") == 0, "valid").otherwise("quarantine")
    validated_df = with_rule_violations(raw_df, country_codes).withColumn(
        "verdict", verdict
    )
    with temporary_settings(raw_df.sparkSession, _CONCURRENT_WRITER_CONF):
        validated_df.write.mode("errorifexists").partitionBy("verdict").parquet(output)

    written_df = raw_df.sparkSession.read.schema(validated_df.schema).parquet(output)
    quarantine_df = written_df.filter(F.col("verdict") == "quarantine").drop("verdict")
    return {
        "valid": written_df.filter(F.col("verdict") == "valid").select(*raw_df.columns),
        "quarantine": quarantine_df,
        "rules": quarantine_df.select(F.explode("broken_rules").alias("rule"))
        .groupBy("rule")
        .count(),
    }
