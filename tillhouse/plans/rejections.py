"""Logging for inputs rejected during a load."""

import logging

from pyspark.sql import DataFrame

from tillhouse.storage.warehouse import Table

log = logging.getLogger(__name__)

_EXAMPLES_IN_LOG = 5


def log_rejections(rejected: DataFrame, count: int, table: Table) -> None:
    """Log a warning with the rejection count and sample rows; `table` holds the full list."""
    if count:
        examples = "".join(
            f"\n  {row.asDict()}"[:300] for row in rejected.take(_EXAMPLES_IN_LOG)
        )
        log.warning(
            "Rejected %d inputs, each listed in %s. For example:%s",
            count,
            table,
            examples,
        )
