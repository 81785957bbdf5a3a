"""Report selections arriving as a stream, resolved into product tree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetry.operators.tree import node_lookup, selection_names
from budgetry.sources.sinks import read_if_there
from budgetry.sources.tables import read_stream


def streaming_request_resolution(spark: SparkSession, folder: str, portfolios: DataFrame,
                                 out_path: str, checkpoint: str) -> DataFrame:
    """Resolve each arriving request into the nodes it names; return all answers so far.

    A stream-static join against the node lookup (built from the whole
    portfolio table).  Each micro-batch writes its distinct answers to its
    own folder, keyed by batch id, so a replayed batch overwrites itself and
    a restart from the checkpoint neither loses nor repeats answers.
    Requests are answered whenever they arrive, however late.
    """
    requests = read_stream(spark, folder, "report_requests")
    lookup = node_lookup(portfolios)
    answers = selection_names(requests).join(lookup, "name").select("request_id", "level", "node")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    query = (
        answers.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    answered = read_if_there(spark, "request_id long, level string, node string", out_path)
    return answered.select("request_id", "level", "node")
