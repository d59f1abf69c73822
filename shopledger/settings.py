"""Session settings the jobs are designed for.

The jobs never change session settings themselves; a deployment applies these
(``spark-submit --conf`` or the builder) and sizes the shuffle for its data.
"""

from __future__ import annotations


def recommended_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of ledger files on ``cores`` cores.

    * Adaptive execution re-plans joins from measured sizes (broadcasting a side
      only when its measured size is under the threshold), coalesces small
      shuffle partitions and splits skewed join partitions, so a hot key such as
      the walk-in customer does not leave one task with a third of the rows.
    * The initial shuffle partition count targets about ``target_partition_bytes``
      per partition and at least two waves of tasks; adaptive execution
      coalesces it down for small stages.
    * Scans split files into 256 MB partitions.
    """
    partitions = max(2 * cores, input_bytes // target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Coalesce small shuffles by size, not to one partition per core.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        # Checkpoints cut lineage in numbering and entity rounds; let Spark
        # remove the files once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
