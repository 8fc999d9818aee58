"""Send actions to the bulk API of a live cluster."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from sensorferry.cluster import RETRYABLE_STATUSES, Cluster
from sensorferry.sinks.delivery import Action, Outcome


@dataclass(frozen=True)
class BulkSender:
    """Posts a chunk as one bulk request and retries actions rejected by an overloaded shard."""

    cluster: Cluster

    def __call__(self, chunk: Sequence[Action]) -> list[Outcome]:
        outcomes: dict[int, Outcome] = {}
        pending = list(range(len(chunk)))
        for _ in self.cluster.attempts():
            outcomes.update(
                zip(pending, self._post([chunk[i] for i in pending]), strict=True)
            )
            pending = [i for i in pending if outcomes[i].status in RETRYABLE_STATUSES]
            if not pending:
                break
        return [outcomes[i] for i in range(len(chunk))]

    def _post(self, actions: Sequence[Action]) -> list[Outcome]:
        payload = "".join(map(_serialize_action, actions))
        response = json.loads(
            self.cluster.call("POST", "/_bulk", payload, "application/x-ndjson")
        )
        results = (
            item[action.op_type] for action, item in zip(actions, response["items"])
        )
        return [
            Outcome(
                result["status"],
                json.dumps(result["error"]) if "error" in result else None,
            )
            for result in results
        ]


def _serialize_action(action: Action) -> str:
    metadata_line = json.dumps(
        {action.op_type: {"_index": action.target_index, "_id": action.doc_id}}
    )
    return (
        f"{metadata_line}\n"
        if action.body is None
        else f"{metadata_line}\n{action.body}\n"
    )
