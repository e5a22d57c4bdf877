"""Batched lookups against an outside service, run on the executors.

Each row of the batch table is one request: a batch number and its key
list. The caller's ``fetch(batch: int, request: str) -> (status, body)`` runs
inside the Python workers, so lookups proceed in parallel across tasks; the
number of partitions bounds the concurrency against the service. ``fetch``
must be idempotent, because task retries and repeated actions can call it
again, and its responses should be stored before use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookbook.schemas import LOOKUP_ANSWERS


def batched_lookup(
    batches: DataFrame,
    fetch: Callable[[int, str], tuple[int, str]],
    concurrency: int = 8,
    request_col: str = "ids",
) -> DataFrame:
    """Call ``fetch`` once per batch and return the answers in the shape of landed lookup responses.

    ``fetch`` gets the batch's key list, or the text in ``request_col`` if the service expects another form.
    A failed request is an answer too: it keeps its row, with the status that it got.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            statuses, bodies = [], []
            for batch, request in zip(part["batch"], part["_request"], strict=True):
                status, body = fetch(int(batch), request)
                statuses.append(int(status))
                bodies.append(body)
            yield pd.DataFrame({"batch_id": part["batch"], "status": statuses, "ids": part["ids"], "body": bodies})

    requests = batches.select("batch", "ids", F.col(request_col).alias("_request"))
    answers = requests.repartition(concurrency, "batch").mapInPandas(run, LOOKUP_ANSWERS)
    return answers.select("batch_id", F.current_timestamp().alias("requested_at"), "status", "ids", "body")
