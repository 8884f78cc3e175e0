"""Corpus-wide totals of keys that many tasks hold, told to each task for its own keys.

Every block of the corpus has a long list of hashed keys with counts. The range of hash
values is dealt to as many nodes as there are blocks; a node adds up the counts of its
range and answers whoever asked. A block does not write to every node, which would be a
row for each pair of them. It writes to ``fan`` relays, each of which takes a part of the
range, merges what ``fan`` senders know of it and passes that on to ``fan`` relays or
nodes with narrower parts. Rows so grow in proportion to the blocks, at ``FAN`` a hop at
most; the answers take the same way back.

With n = fan ** hops nodes, sender s writes to (s * fan + k) % n for k below ``fan``. After
h hops the last h digits of a node's number, to the base ``fan``, are its part of the range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FAN = 4096  # receivers of one sender at most: blocks of 16 MB of text send them some kilobytes each

MESSAGE_DDL = "node bigint, sender bigint, keys array<binary>, counts array<binary>"
ANSWER_DDL = "node bigint, part bigint, totals array<binary>, sums array<bigint>, distinct array<bigint>"
_BINARIES = pa.list_(pa.binary())
MESSAGE = pa.schema([("node", pa.int64()), ("sender", pa.int64()), ("keys", _BINARIES), ("counts", _BINARIES)])
ANSWER = pa.schema(
    [("node", pa.int64()), ("part", pa.int64()), ("totals", _BINARIES)]
    + [(name, pa.list_(pa.int64())) for name in ("sums", "distinct")]
)


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers by byte plane, without the upper planes that are empty."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view(np.uint64).ravel()


class Exchange:
    """The ways between ``blocks`` blocks and as many nodes or a few more.

    Keys come as several lists, such as words and pairs. ``shifts`` says for each how many
    low bits of its keys are zero and need not travel.
    """

    def __init__(self, blocks: int, shifts: tuple[int, ...]):
        self.shifts, self.hops = shifts, 1
        while FAN**self.hops < blocks:
            self.hops += 1
        self.fan = max(1, int(blocks ** (1 / self.hops)))
        while self.fan**self.hops < blocks:
            self.fan += 1
        self.nodes = self.fan**self.hops

    def _low(self, node: int, hop: int) -> int:
        """Where the node's part of the hash range begins after ``hop`` hops."""
        parts = self.fan**hop
        return ((node % parts) << 64) // parts

    def send(self, sender: int, hop: int, keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.Table:
        """The sender's sorted distinct keys and their counts, cut into one message a receiver."""
        nodes = [(sender * self.fan + k) % self.nodes for k in range(self.fan)]
        lows = [self._low(node, hop + 1) for node in nodes]
        packed_keys, packed_counts = [], []
        for own, count, shift in zip(keys, counts, self.shifts):
            cuts = [0, *np.searchsorted(own, np.array(lows[1:], np.uint64)).tolist(), len(own)]
            parts = list(zip(lows, cuts, cuts[1:]))
            steps = (np.diff(own[a:b], prepend=np.uint64(low >> shift << shift)) for low, a, b in parts)
            packed_keys.append([pack(step >> np.uint64(shift)) for step in steps])
            packed_counts.append([pack(count[a:b].astype(np.uint64)) for _, a, b in parts])
        columns = [nodes, [sender] * self.fan, list(zip(*packed_keys)), list(zip(*packed_counts))]
        return pa.table([pa.array(c, field.type) for c, field in zip(columns, MESSAGE)], schema=MESSAGE)

    def _merge(self, node: int, hop: int, messages: pa.Table):
        """Per list: the distinct keys of all messages, their counts, each message's keys among them, its ends."""
        keys, counts = messages.column("keys").to_pylist(), messages.column("counts").to_pylist()
        for i, shift in enumerate(self.shifts):
            low = np.uint64(self._low(node, hop) >> shift << shift)
            own = [np.cumsum(unpack(x[i]) << np.uint64(shift), dtype=np.uint64) + low for x in keys]
            distinct, which = np.unique(np.concatenate(own), return_inverse=True)
            total = np.zeros(len(distinct), np.uint64)
            np.add.at(total, which, np.concatenate([unpack(x[i]) for x in counts]))
            yield distinct, total, which, np.cumsum([len(x) for x in own])[:-1]

    def _relay(self, hop: int) -> Callable:
        def run(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
            node = key[0].as_py()
            keys, counts, _, _ = zip(*self._merge(node, hop, messages))
            return self.send(node, hop, keys, counts)

        return run

    def _reply(self, node: int, messages: pa.Table, merged: list, totals: list, sums: list, distinct: list) -> pa.Table:
        """One answer a message: the totals of its keys, in their order."""
        split = [
            [pack(x) for x in np.split(total[which], ends)]
            for total, (_, _, which, ends) in zip(totals, merged)
        ]
        rows = len(messages)
        senders = messages.column("sender").to_pylist()
        columns = [senders, [node % self.fan] * rows, list(zip(*split)), [sums] * rows, [distinct] * rows]
        return pa.table([pa.array(c, field.type) for c, field in zip(columns, ANSWER)], schema=ANSWER)

    def _total(self) -> Callable:
        def run(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
            merged = list(self._merge(key[0].as_py(), self.hops, messages))
            totals = [total for _, total, _, _ in merged]
            sums, distinct = [int(x.sum()) for x in totals], [int((x > 0).sum()) for x in totals]
            return self._reply(key[0].as_py(), messages, merged, totals, sums, distinct)

        return run

    def _pass_back(self, hop: int) -> Callable:
        def run(key: tuple[pa.Scalar, ...], messages: pa.Table, answers: pa.Table) -> pa.Table:
            node = key[0].as_py()
            return self._reply(node, messages, list(self._merge(node, hop, messages)), *self.read(answers))

        return run

    def read(self, answers: pa.Table) -> tuple[list[np.ndarray], list[int], list[int]]:
        """From all answers to one sender, per list: its keys' totals, and the corpus's sum and distinct keys.

        A relay's sum and distinct keys are those of its part of the range. Keys that are
        counted nowhere are not distinct keys.
        """
        rows = answers.sort_by("part")
        totals = [np.concatenate([unpack(x) for x in parts]) for parts in zip(*rows.column("totals").to_pylist())]
        sums, distinct = ([sum(x) for x in zip(*rows.column(c).to_pylist())] for c in ("sums", "distinct"))
        return totals, sums, distinct

    def totals(self, messages: DataFrame) -> DataFrame:
        """The answers to the blocks (column ``node``) that sent these messages with hop 0."""
        sent = [messages.repartition(self.nodes, "node")]
        for hop in range(1, self.hops):
            relayed = sent[-1].groupBy("node").applyInArrow(self._relay(hop), MESSAGE_DDL)
            sent.append(relayed.repartition(self.nodes, "node"))
        answers = sent[-1].groupBy("node").applyInArrow(self._total(), ANSWER_DDL)
        for hop in range(self.hops - 1, 0, -1):
            both = sent[hop - 1].groupBy("node").cogroup(answers.groupBy("node"))
            answers = both.applyInArrow(self._pass_back(hop), ANSWER_DDL)
        return answers
