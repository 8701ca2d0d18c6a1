"""Fan-out writes from one input to multiple sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.scratch import materialize, scratch_scope


def fan_out(df: DataFrame, *sinks: Callable[[DataFrame], None]) -> None:
    """Write the same rows to each sink sequentially.

    The input is materialized once, so the sinks receive identical data even if the source changes or an
    executor is lost. Writes are not atomic across sinks: if one fails, earlier writes are not rolled back.
    """
    with scratch_scope():
        materialized_df = materialize(df)
        for sink in sinks:
            sink(materialized_df)
