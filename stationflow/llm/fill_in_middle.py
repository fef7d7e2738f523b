"""Fill-in-the-middle training texts: a document's middle moves behind its suffix.

Each text is cut at two places into prefix, middle and suffix.  The output marks
the three and puts the middle last, so that a model which reads left to right
learns to fill gaps.  Cuts, form and the share of texts left as they are come from
a hash of the document's key, so every run gives the same output.

Spark deals the rows; inside a batch, texts are lists of code points that are
filtered by the role of each point and joined again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose code points are held as separate values at one time.
_WINDOW = 1_000_000

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Marks(NamedTuple):
    """The strings that introduce the parts of a text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """No mark may be empty, hold another one or end as one begins: parts could not be told apart."""
        for i, a in enumerate(self):
            for j, b in enumerate(self):
                if not a or (i != j and a in b) or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))):
                    raise ValueError(f"marks can be confused: {a!r} and {b!r}")


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Windows over all texts: list arrays of code points, and the text of each list.

    A text longer than a window continues in the next one.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    first = 0
    while first < len(data):
        last = min(first + _WINDOW, len(data))
        while last < len(data) and data[last] & 0xC0 == 0x80:  # not inside a code point
            last += 1
        window = data[first:last]
        points = np.append(np.flatnonzero(window & 0xC0 != 0x80), len(window)).astype(np.int32)
        points[0] = 0
        values = pa.StringArray.from_buffers(len(points) - 1, pa.py_buffer(points), pa.py_buffer(np.ascontiguousarray(window)))
        texts_here = np.arange(np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "left") + 1)
        bounds = np.clip(np.concatenate(([first], ends[texts_here])), first, last) - first
        yield texts_here, pa.ListArray.from_arrays(np.searchsorted(points, bounds).astype(np.int32), values)
        first = last


def cut(texts: pa.Array, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Prefixes, middles and suffixes of ``texts``, which hold ``low`` and ``high`` code points before the cuts."""
    found: list[list[pa.Array]] = [[], [], []]
    owners, before = [], np.zeros(len(texts), np.int64)
    for own, units in _parts(texts):
        parents = pc.list_parent_indices(units).to_numpy()
        begins = units.offsets.to_numpy()
        ordinals = np.arange(len(parents)) - begins[parents] + before[own][parents]
        before[own] += np.diff(begins)
        role = (ordinals >= low[own][parents]).astype(np.int8) + (ordinals >= high[own][parents])
        for part in range(3):
            mask = role == part
            counts = np.bincount(parents[mask], minlength=len(own))
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), units.values.filter(pa.array(mask)))
            found[part].append(pc.binary_join(lists, ""))
        owners.append(own)
    # a text that spans windows is put together from its pieces; empty texts have none
    bounds = np.searchsorted(np.concatenate([*owners, np.zeros(0, np.int64)]), np.arange(len(texts) + 1)).astype(np.int32)
    return [pc.binary_join(pa.ListArray.from_arrays(bounds, pa.concat_arrays([pa.array([], pa.string()), *x])), "") for x in found]


def _arranged(marks: Marks) -> Column:
    def arrange(text: pa.Array, form: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        changed = pc.not_equal(form, PLAIN)
        if not pc.any(changed).as_py():
            return text.cast(pa.string())
        prefix, middle, suffix = cut(text.filter(changed), low.filter(changed).to_numpy(), high.filter(changed).to_numpy())
        prefix = pc.binary_join_element_wise(marks.prefix, prefix, "")
        suffix = pc.binary_join_element_wise(marks.suffix, suffix, "")
        middle = pc.binary_join_element_wise(marks.middle, middle, "")
        prefix_first = pc.equal(form.filter(changed), PREFIX_FIRST)
        joined = pc.binary_join_element_wise(
            pc.if_else(prefix_first, prefix, suffix), pc.if_else(prefix_first, suffix, prefix), middle, "")
        return pc.replace_with_mask(text.cast(pa.string()), changed, joined)

    return F.arrow_udf(arrange, "string")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20, marks: Marks = Marks()) -> DataFrame:
    """``docs`` with ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``:
    the text as it is.  A text is plain if it is null or empty, holds a mark, or its
    hash says so; the lengths are then null.  The output of a null text is empty.
    Rows with equal or null keys are cut by the same hash.  Other columns are kept,
    except those of the four names, which are replaced.
    """
    marks.check()
    text, n = F.coalesce("text", F.lit("")), F.col("_n")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")
    holds_mark = F.contains("_text", F.lit(marks.prefix)) | F.contains("_text", F.lit(marks.suffix)) | F.contains("_text", F.lit(marks.middle))
    made = ("form", "prefix_chars", "middle_chars", "output")
    out = docs.drop(*made).withColumns({"_text": text, "_digest": digest}).withColumn("_n", F.char_length("_text").cast("long"))
    out = out.withColumns({
        "form": F.when((n == 0) | holds_mark | (draw(2) % 100 >= 100 - plain_percent), PLAIN)
        .when(draw(3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST),
        "_low": F.least(draw(0) % (n + 1), draw(1) % (n + 1)), "_high": F.greatest(draw(0) % (n + 1), draw(1) % (n + 1)),
    })
    changed = F.col("form") != PLAIN
    return out.withColumns({
        "prefix_chars": F.when(changed, F.col("_low")), "middle_chars": F.when(changed, F.col("_high") - F.col("_low")),
        "output": _arranged(marks)("_text", "form", "_low", "_high"),
    }).drop("_text", "_digest", "_n", "_low", "_high")


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that :func:`fill_in_middle` arranged as ``output``."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks), -1)
    prefix_first = F.concat(parts[1], parts[3], parts[2])
    return F.when(form == PLAIN, output).when(form == PREFIX_FIRST, prefix_first).otherwise(F.concat(parts[2], parts[3], parts[1]))
