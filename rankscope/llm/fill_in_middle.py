"""Texts rearranged for fill-in-the-middle training, by Arrow compute functions on whole batches.

A text is cut into units: runs of ASCII letters, and single other characters. Two cut points divide
the units into prefix, middle and suffix; the middle moves to the end, behind markers that name the
pieces. All texts of a batch are cut, sorted into pieces and joined together at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankscope.llm.texts import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A unit in UTF-8 bytes, and a byte that no UTF-8 text has.
UNIT = rb"([A-Za-z]+|[\x00-\x7F]|[\xC0-\xF7][\x80-\xBF]*)"
END = b"\xff"


def drawn_numbers(doc_id: Column | str, seed: int = 1) -> Column:
    """Four numbers from 0 to 2**32 - 1 drawn from an id: the hexadecimal groups of a SHA-256 digest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.transform(F.array(*(F.lit(i) for i in range(4))),
                       lambda i: F.conv(F.substring(digest, i * 8 + 1, F.lit(8)), 16, 10).cast("long"))


def units(texts: pa.Array) -> pa.Array:
    """The units of every text, as one list a text."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), pattern=UNIT, replacement=rb"\1" + END)
    lists = pc.split_pattern(marked, pattern=END)
    counts = pc.list_value_length(lists).to_numpy() - 1  # behind the last unit stands an empty rest
    whole = np.ones(len(lists.flatten()), bool)
    whole[np.cumsum(counts + 1) - 1] = False
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), lists.flatten().filter(pa.array(whole)))


def pieces(lists: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """The texts of each list's units before ``first``, from there to ``second``, and from there on."""
    values, parent = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(values)) - lists.offsets.to_numpy()[:-1][parent]
    role = (ordinal >= first[parent]).astype(np.int8) + (ordinal >= second[parent])
    found = []
    for wanted in range(3):
        mine = role == wanted
        starts = np.concatenate([[0], np.cumsum(np.bincount(parent[mine], minlength=len(lists)))])
        chosen = pa.LargeListArray.from_arrays(starts, values.filter(pa.array(mine)))
        found.append(pc.binary_join(chosen.cast(pa.list_(pa.large_binary())), pa.scalar(b"", pa.large_binary())).cast(pa.large_string()))
    return found


def rearranged(texts: pa.Array, drawn: np.ndarray, plain_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    """Columns n, form, prefix_chars, middle_chars and output of a batch of texts and their four numbers."""
    lists = units(texts)
    n = np.diff(lists.offsets.to_numpy())
    cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    prefix, middle, suffix = pieces(lists, cuts[:, 0], cuts[:, 1])
    marked = pc.match_substring_regex(texts, "|".join([PREFIX, SUFFIX, MIDDLE])).to_numpy(zero_copy_only=False)
    plain = pa.array((n == 0) | marked | (drawn[:, 2] % 100 >= 100 - plain_percent))
    suffix_first = pa.array(drawn[:, 3] % 100 < suffix_first_percent)
    mark = {m: pa.scalar(m, pa.large_string()) for m in (PREFIX, SUFFIX, MIDDLE, "")}
    psm = pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, mark[""])
    spm = pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, mark[""])
    none = pa.scalar(None, pa.int64())
    return [pa.array(n, pa.int64()), pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
            *(pc.if_else(plain, none, pc.utf8_length(p).cast(pa.int64())) for p in (prefix, middle)),
            pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)).cast(pa.string())]


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """One row (doc_id, n, form, prefix_chars, middle_chars, output) for every document.

    ``n`` counts the units of the text. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) or ``plain`` (the text as it is): empty texts, texts with a marker in them and
    ``plain_percent`` of the others. Cut points and form are drawn from the id, so reruns agree and
    repeated rows get equal results; rows without an id share one draw. A null text counts as empty.
    """
    fields = StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in slices(batches):
            texts = rows.column(1).fill_null("").cast(pa.large_string())
            drawn = rows.column(2).flatten().to_numpy().reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([rows.column(0), *rearranged(texts, drawn, plain_percent, suffix_first_percent)],
                                             ["doc_id", *fields.names])

    source = docs.select("doc_id", "text", drawn_numbers("doc_id", seed).alias("drawn"))
    return source.mapInArrow(run, StructType([docs.schema["doc_id"], *fields]))


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text, rebuilt from an output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def between(left: str, right: str | None) -> Column:
        rest = F.substring(output, F.locate(left, output) + F.lit(len(left)), F.length(output))
        return rest if right is None else F.substring_index(rest, right, 1)

    middle = between(MIDDLE, None)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))


def digests(rearranged_docs: DataFrame) -> DataFrame:
    """Results of ``fill_in_middle`` with SHA-256 digests of each output and of the text rebuilt from it."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return rearranged_docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                                  digest(restored("output", "form")).alias("restored_sha256"))
