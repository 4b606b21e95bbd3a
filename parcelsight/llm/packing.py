"""Pack token sequences by best fit, certified by lower bounds.

Documents are encoded, ended and, if longer than a sequence, cut.  Their pieces
are dealt to groups, and each group is packed by best-fit decreasing.  Dual
feasible functions give a lower bound of the sequences a group needs.  A group
that meets its bound is done; of the others, the sequences with the most room
give up their pieces, which fewer groups then pack anew.  The last group exchanges
pieces between its sequences until it meets its bound or has had its rounds.
"""

from __future__ import annotations

import random
import zlib
from array import array
from collections import defaultdict

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.byte_bpe import tokenizer_file
from parcelsight.llm.common import read_documents, stored
from parcelsight.llm.token_ids import byte_tokens

SEQUENCE_TOKENS = 1024
END_ID = 2

# Pieces that one group packs, on average; bounds a task's memory.
GROUP_PIECES = 100_000

# Groups that even a small table is dealt to at first.
FIRST_GROUPS = 4

# Exchanges that the last group tries, and the sequences that take part in each.
EXCHANGE_ROUNDS = 1000
EXCHANGE_SEQUENCES = 12


def _pieces(path: str, capacity: int, end_id: int):
    """Cut every text's ids into pieces; only a first piece may be shorter."""
    end = end_id.to_bytes(4, "little")

    def cut(texts: pa.Array) -> pa.Array:
        rows, encode = [], byte_tokens(path).ids
        for text in texts:
            ids = array("I", encode(text.as_py() or "")).tobytes() + end
            total = len(ids) // 4
            edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
            rows.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))])
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return pa.array(rows, pa.list_(kind))
    return cut


def sequences_needed(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> int:
    """A lower bound of the sequences for so many pieces of each length, the best
    of two families of dual feasible functions.  One rounds lengths over
    capacity - k up to all and those under k down to nothing; the other rounds
    to k-ths, which counts how many pieces fit side by side."""
    best = 0
    for k in range(0, capacity // 2 + 1, max(1, capacity // 64)):
        total = sum(n * (capacity if size > capacity - k else 0 if size < k else size) for size, n in lengths.items())
        best = max(best, -(-total // capacity))
    for k in range(1, 17):
        total = 0
        for size, n in lengths.items():
            parts, rest = divmod((k + 1) * size, capacity)
            total += n * (parts * capacity if rest else k * size)
        best = max(best, -(-total // (k * capacity)))
    return best


def best_fit(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> tuple[list[int], list[int], list[int]]:
    """Each piece's sequence and offset, and each sequence's tokens; longest
    pieces first, each into the fullest sequence that has room."""
    bins, offsets, used = [0] * len(lengths), [0] * len(lengths), []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some sequence has r tokens of room
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target = capacity, len(used)
            used.append(0)
        bins[item], offsets[item] = target, used[target]
        used[target] += size
        if room > size:
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins, offsets, used


def _fullest(lengths: list[int], capacity: int) -> list[int]:
    """Places of the pieces that together fill a sequence best."""
    sums = [1]  # bit s is set if some of the pieces so far have s tokens
    for size in lengths:
        sums.append((sums[-1] | sums[-1] << size) & (2 << capacity) - 1)
    left, chosen = sums[-1].bit_length() - 1, []
    for i in range(len(lengths) - 1, -1, -1):
        if not sums[i] >> left & 1:
            chosen.append(i)
            left -= lengths[i]
    return chosen


def exchange(lengths: list[int], bins: list[int], needed: int, capacity: int = SEQUENCE_TOKENS) -> tuple[list[int], list[int], list[int]]:
    """Like ``best_fit``, from its sequences: the one with the most room and some
    others are filled anew, one after the other, which gathers their room in the
    last until that is empty.  Ends at ``needed`` sequences or after all rounds."""
    sequences, draw = defaultdict(list), random.Random(0)
    for item, target in enumerate(bins):
        sequences[target].append(item)
    sequences = list(sequences.values())
    tokens = lambda items: sum(lengths[i] for i in items)
    used = [tokens(items) for items in sequences]
    for _ in range(EXCHANGE_ROUNDS):
        if len(sequences) <= needed:
            break
        chosen = {used.index(min(used)), *draw.sample(range(len(sequences)), min(EXCHANGE_SEQUENCES, len(sequences)))}
        waiting, filled = [i for b in chosen for i in sequences[b]], []
        draw.shuffle(waiting)
        waiting.sort(key=lengths.__getitem__, reverse=True)
        while waiting:
            # The longest piece first, as it is the hardest to place.
            rest = [waiting[1 + i] for i in _fullest([lengths[i] for i in waiting[1:]], capacity - lengths[waiting[0]])]
            filled.append([waiting[0], *rest])
            placed = set(filled[-1])
            waiting = [i for i in waiting if i not in placed]
        if sum(tokens(x) ** 2 for x in filled) >= sum(used[b] ** 2 for b in chosen) and len(filled) <= len(chosen):
            sequences = [x for b, x in enumerate(sequences) if b not in chosen] + filled
            used = [n for b, n in enumerate(used) if b not in chosen] + [tokens(x) for x in filled]
    bins, offsets, used = [0] * len(lengths), [0] * len(lengths), [0] * len(sequences)
    for target, items in enumerate(sequences):
        for item in items:
            bins[item], offsets[item] = target, used[target]
            used[target] += lengths[item]
    return bins, offsets, used


def _pack_group(last: bool, fits_one: bool, capacity: int):
    def pack(key, rows):
        rows = rows.sort_values(["length", "row", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].tolist()
        bins, offsets, used = best_fit(lengths, capacity)
        needed = sequences_needed(rows["length"].value_counts().to_dict(), capacity)
        if last and len(used) > needed:
            bins, offsets, used = exchange(lengths, bins, needed, capacity)
        # The sequences with the most room, enough of them to close the gap; at
        # most a quarter, so that each level has far fewer than the one before.
        # If one group can take all pieces, it gets every sequence with room.
        emptiest = sorted(range(len(used)), key=used.__getitem__)[:0 if last else min(16 * (len(used) - needed) + 1, len(used) // 4)]
        again = set(emptiest) if any(used[b] < capacity for b in emptiest) else set()
        if fits_one and not last:
            again = {b for b, n in enumerate(used) if n < capacity}
        rows["sequence_id"] = [(int(key[0]) << 32) + b for b in bins]
        rows["offset"] = offsets
        rows["open"] = [b in again for b in bins]
        return rows[["row", "piece", "length", "sequence_id", "offset", "open"]]
    return pack


def place(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """(row, piece, sequence_id, offset) for pieces with (row, piece, length)."""
    schema = "row long, piece int, length long, sequence_id long, offset long, open boolean"
    waiting, done, level = pieces.select("row", "piece", "length"), None, 0
    count = waiting.count()
    while True:
        groups = max(-(-count // group_pieces), 0 if level else FIRST_GROUPS)
        last = groups <= 1
        # Group numbers differ between levels, so sequence numbers do too.
        group = F.pmod(F.xxhash64("row", "piece", F.lit(level)), F.lit(max(groups, 1))) + (level << 24)
        packed = stored(waiting.groupBy(group.alias("group")).applyInPandas(_pack_group(last, count <= group_pieces, capacity), schema), "packed")
        closed = packed.where("not open").select("row", "piece", "sequence_id", "offset")
        done = closed if done is None else done.unionByName(closed)
        if last:
            return done
        waiting = packed.where("open").select("row", "piece", "length")
        level, count = level + 1, waiting.count()
        if not count:
            return done


def packed_documents(documents: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Where each piece of every document lies in the packed sequences: doc_id,
    piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is a single end token.  Repeated rows and doc_ids are
    packed once for each row.
    """
    cut = F.arrow_udf(_pieces(path, capacity, end_id), "array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    pieces = stored(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), cut("text").alias("p"))
                    .select("doc_id", "row", F.inline("p")), "pieces")
    return pieces.join(place(pieces, capacity), ["row", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_packed(spark, folder: str) -> DataFrame:
    """Pack every document of a corpus folder into sequences of 1024 tokens."""
    return packed_documents(read_documents(spark, folder), tokenizer_file())
