"""Conversations as training texts within a token budget, with a mask of what a model shall learn.

Prefix sums of the turns' tokens choose spans of whole turns. Each window repeats the system turn
and a limited history before its new turns; only the new assistant texts are targets, so each is
learnt once. Control strings inside roles and texts are escaped, and reading a window undoes it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.turns import conversation_digests, ordered_turns
from marketlens.session import store

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that this template or other common ones give a meaning; inside texts they are escaped.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
           "<|system|>", "<|user|>", "<|assistant|>", "<|endoftext|>", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>")
#: What follows a control string's first character, < or [.
REST = "(?=" + "|".join(r"\Q" + c[1:] + r"\E" for c in CONTROL) + ")"

BUDGET = 2048
#: Earlier turns are repeated up to so many tokens; a system turn up to half of the budget.
HISTORY = 512
#: Tokens of a turn's three marks.
MARKS = 3
#: Turns of windows leave a task in batches of about so many.
MEMBER_ROWS = 1 << 16
#: How the byte-pair vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: Column) -> Column:
    """``text`` with a backslash, or one more, after the first character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + REST, "$1$2")


def byte_pair_tokens(path: str | None = None) -> Callable[[Column], Column]:
    """A function that counts a column's tokens by a file of byte-pair ranks, by default one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield pa.array([len(encoding.encode_ordinary(t or "")) for t in texts.to_pylist()], pa.int64())

    return tokens


def spans(tokens: np.ndarray, retained: bool, budget: int, history: int) -> list[tuple[int, int, int]]:
    """First repeated, first new and end turn of each window over turns of so many ``tokens``.

    Every turn is new in exactly one window. Windows keep room for the first turn if it is ``retained``.
    """
    sums = np.concatenate(([0], np.cumsum(tokens)))
    found, at = [], 0
    while at < len(tokens):
        room = budget - (int(tokens[0]) if retained and at else 0)
        # History gives way to the next turn, which always has a place.
        least = max(sums[at] - history, sums[at + 1] - room)
        first = min(at, max(int(np.searchsorted(sums, least)), int(retained)))
        end = max(at + 1, int(np.searchsorted(sums, sums[first] + room, "right")) - 1)
        found.append((first, at, end))
        at = end
    return found


def _members(budget: int, history: int):
    """Batches of conversations' turn sizes to one row for each turn of each window."""
    def members(batches):
        for batch in batches:
            found, count = [], 0
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                places, tokens, system = (turns.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                retained = bool(system[0]) and tokens[0] <= budget // 2
                for number, (first, new, end) in enumerate(spans(tokens, retained, budget, history)):
                    rows = np.arange(first, end)
                    rows = np.concatenate(([0], rows)) if retained and first else rows
                    found.append(([conv_id] * len(rows), np.full(len(rows), number), places[rows], rows < new))
                    count += len(rows)
                    if count >= MEMBER_ROWS:
                        yield _member_batch(found)
                        found, count = [], 0
            if found:
                yield _member_batch(found)

    return members


def _member_batch(found: list[tuple]) -> pa.RecordBatch:
    ids, *rest = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array([i for part in ids for i in part], pa.int64()), *(pa.array(np.concatenate(r)) for r in rest)],
                                      ["conv_id", "window", "member", "repeated"])


def chat_windows(turns: DataFrame, tokens: Callable[[Column], Column] | None = None,
                 budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, window, text, targets, n_repeated, n_tokens``: the conversations as training texts.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as empty, null turns come
    first, repeated rows are turns of their own. ``targets`` holds start and length, in characters, of the texts a
    model learns: those of the assistant, each in one window only. The first ``n_repeated`` turns of
    a window stand in an earlier one. ``tokens`` counts a column's tokens, by default with ``byte_pair_tokens``.
    A window exceeds ``budget`` only where one turn, with the system turn before it, does; no turn is cut.
    """
    placed = ordered_turns(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                        F.coalesce("text", F.lit("")).alias("text")))
    count = tokens or byte_pair_tokens()
    sized = store(placed.withColumn("tokens", count(F.concat("role", F.lit("\n"), "text")) + MARKS), "sized_turns")
    sizes = sized.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("place", "tokens", (F.col("role") == "system").alias("system")))).alias("turns"))
    members = sizes.mapInArrow(_members(budget, history), "conv_id long, window long, member long, repeated boolean")
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    pieces = (members.join(sized.drop("conv_id"), F.col("member") == F.col("place"))
              .select("conv_id", "window", F.struct(
                  "place", "repeated", "tokens", F.length(head).alias("head"), F.length(body).alias("body"),
                  (~F.col("repeated") & (F.col("role") == "assistant")).alias("target"),
                  F.concat(head, body, F.lit(END)).alias("piece")).alias("part")))
    windows = pieces.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("targets"))
    targets = F.aggregate("parts", start, lambda done, p: F.struct(
        (done["at"] + p["head"] + p["body"] + len(END)).alias("at"),
        F.when(p["target"], F.array_append(done["targets"], F.struct((done["at"] + p["head"]).alias("start"), p["body"].alias("length"))))
        .otherwise(done["targets"]).alias("targets")))["targets"]
    return windows.select(
        "conv_id", "window", F.array_join("parts.piece", "").alias("text"), targets.alias("targets"),
        F.size(F.filter("parts", lambda p: p["repeated"])).alias("n_repeated"),
        F.aggregate("parts.tokens", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_tokens"))


def read_windows(windows: DataFrame) -> DataFrame:
    """``windows`` with two more columns: ``turns``, role and text of each new turn, and ``learnt``, the texts under the mask.

    Both are as they were before formatting.
    """
    pieces = F.split("text", r"\Q" + TURN + r"\E")  # the first one is empty
    new = F.slice(pieces, F.col("n_repeated") + 2, F.size(pieces))
    turns = F.transform(new, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))
    learnt = F.transform("targets", lambda t: unescape(F.substring(F.col("text"), t["start"] + 1, t["length"])))
    return windows.withColumns({"turns": turns, "learnt": learnt})


def window_digests(windows: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its windows.

    ``n_turns`` and ``turns_sha256`` (of role and text, each followed by a line break) show that no
    turn is lost, ``loss_chars`` and ``loss_sha256`` that each answer is learnt once;
    ``formatted_chars`` counts what the windows hold with marks and repeats.
    """
    line = F.lit("\n")
    parts = read_windows(windows).select(
        "conv_id", "window", F.size("turns").alias("n_turns"), F.length("text").alias("formatted_chars"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "").alias("turns_sha256"),
        F.array_join("learnt", "").alias("loss_sha256")).withColumn("loss_chars", F.length("loss_sha256"))
    return conversation_digests(parts, "window", ["n_turns", "loss_chars", "formatted_chars"], ["turns_sha256", "loss_sha256"])
