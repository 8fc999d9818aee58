"""Send bulk actions to a target from the executors and write failures to a dead-letter table.

Spark may rerun a task, so every action needs a stable ``doc_id`` to be idempotent. The target then
responds to the repeated attempt with "already exists", which is treated as success.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from sensorferry.schema import MEASUREMENTS, JSON_FIELD_BY_COLUMN, TEXT
from sensorferry.settings import REQUEST_SIZE
from sensorferry.storage.folders import write_table

CREATED = 201
BAD_REQUEST = 400
NOT_FOUND = 404
ALREADY_EXISTS = 409

# HTTP status, per operation type, indicating that an earlier attempt already applied the action.
_ALREADY_APPLIED_STATUS = {"create": ALREADY_EXISTS, "delete": NOT_FOUND}
_RESULT_COLUMNS = ("chunk_id", "error", "body")


class Action(NamedTuple):
    """A bulk operation on a single document."""

    op_type: str
    target_index: str
    doc_id: str
    body: str | None


class Outcome(NamedTuple):
    """The target's response to one action: an HTTP status and the error reason, if any."""

    status: int
    reason: str | None = None


Sender = Callable[[Sequence[Action]], Sequence[Outcome]]


@dataclass(frozen=True)
class Delivery:
    """Materialized delivery results. Reading them does not resend any actions."""

    results: DataFrame
    dead_letters: DataFrame


def deliver(
    actions_df: DataFrame,
    sender: Sender,
    output_dir: str,
    chunk_size: int = REQUEST_SIZE,
) -> Delivery:
    """Send all actions in chunks, continuing after failures.

    ``sender`` runs on the executors and returns one outcome per action in a chunk. Each action
    gets a row with ``chunk_id``, ``ok`` and ``error`` in ``<output_dir>/results``. Failed actions
    are also written to ``<output_dir>/dead_letters`` with their bodies so they can be replayed.
    """
    actions_df = actions_df.drop("error")
    passthrough_schema = actions_df.drop("body").schema
    schema = StructType(
        [*passthrough_schema, *(StructField(name, TEXT) for name in _RESULT_COLUMNS)]
    )
    responses_df = actions_df.mapInArrow(
        lambda batches: _send_batches(batches, sender, chunk_size), schema
    )
    results_df = write_table(
        responses_df.withColumn("ok", col("error").isNull()), f"{output_dir}/results"
    )
    failed_df = results_df.filter(~col("ok")).select(*actions_df.columns, "error")
    return Delivery(
        results_df.drop("body"), write_table(failed_df, f"{output_dir}/dead_letters")
    )


def _send_batches(
    batches: Iterator[pa.RecordBatch], sender: Sender, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for batch_index, batch in enumerate(batches):
        actions = list(
            map(Action, *(batch[name].to_pylist() for name in Action._fields))
        )
        chunk_ids, errors = [], []
        for start in range(0, len(actions), chunk_size):
            chunk = actions[start : start + chunk_size]
            chunk_ids += [f"{partition_id}-{batch_index}-{start // chunk_size}"] * len(
                chunk
            )
            errors += _send_chunk(chunk, sender)
        failed_bodies = [
            action.body if error else None for action, error in zip(actions, errors)
        ]
        result_batch = batch.drop_columns(["body"])
        for name, values in zip(_RESULT_COLUMNS, (chunk_ids, errors, failed_bodies)):
            result_batch = result_batch.append_column(
                name, pa.array(values, batch["body"].type)
            )
        yield result_batch


def _send_chunk(chunk: Sequence[Action], sender: Sender) -> list[str | None]:
    try:
        action_outcomes = list(zip(chunk, sender(chunk), strict=True))
    except Exception as exc:
        return [f"request failed: {exc!r}"] * len(chunk)
    return [
        (
            None
            if 200 <= status < 300
            or status == _ALREADY_APPLIED_STATUS.get(action.op_type)
            else f"{status}: {reason or 'refused'}"
        )
        for action, (status, reason) in action_outcomes
    ]


def rehearse(chunk: Sequence[Action]) -> list[Outcome]:
    """Dry-run a chunk: store nothing, and reject the readings that the target would reject.

    The target's measurement fields accept only JSON numbers, so infinite values are invalid.
    """
    return [_check_measurements(json.loads(action.body)) for action in chunk]


def _check_measurements(document: dict) -> Outcome:
    for name in MEASUREMENTS:
        value = document.get(JSON_FIELD_BY_COLUMN[name])
        if isinstance(value, str):
            return Outcome(
                BAD_REQUEST,
                f"{JSON_FIELD_BY_COLUMN[name]} is not a finite number: {value}",
            )
    return Outcome(CREATED)
