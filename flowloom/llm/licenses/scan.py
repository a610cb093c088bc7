"""Scan a DataFrame of documents for license notices.

Each block that passes the keyword prefilter is compressed with every template as a dictionary.
Templates whose required phrases are present are then compared word by word, highest savings first.
Compression alone barely distinguishes version 2 from version 3, or "licensed" from "not licensed".
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flowloom.llm.columns import text_or_empty
from flowloom.llm.licenses.matching import (
    LicenseMatcher,
    build_prefilter_pattern,
    tokenize,
)
from flowloom.llm.licenses.templates import CUE_PATTERN, DEFAULT_TEMPLATES, Template
from flowloom.llm.tasks import batch_column

NOTICES_SCHEMA = (
    "array<struct<license string, status string, rank int, saved_bytes int,"
    " missing array<string>, added array<string>, block_start long, block_end long>>"
)

# A block ends at a blank line or a line that ends a sentence (excluding initials such as "v.").
BLOCK_END = re.compile(r"(?<=[.!?])(?<!\b[^\W\d]\.)[ \t\r]*\n|\n[ \t\r]*\n|\Z")
BLOCK_CACHE_SIZE = 4096


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Add the `notices` found in each text, and the sorted `licenses` of the confirmed ones.

    A notice's status is `verbatim`, `reworded` (only optional words differ) or `unconfirmed`
    (similar to a template, but a required phrase is altered or negated). Each notice lists the
    `missing` template words, the `added` words and its block's code point range. A block is
    scanned if it has a template's required phrases or matches the `cues` regex, so `cues` only
    affects unconfirmed notices. Texts without notices, including nulls, get empty arrays. Rows are
    processed independently, so duplicates and null ids have no effect.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    cues = f"{cues}|{build_prefilter_pattern(templates)}"
    scanner = _Scanner(templates, cues)
    arrow_type = to_arrow_type(DataType.fromDDL(NOTICES_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        has_cue = pc.match_substring_regex(texts, cues, ignore_case=True).to_pylist()
        notices = [
            scanner.notices(text.as_py()) if hit else []
            for text, hit in zip(texts, has_cue)
        ]
        return pa.array(notices, arrow_type)

    confirmed = F.filter("notices", lambda notice: notice["status"] != "unconfirmed")
    scanned = docs.withColumn(
        "notices", batch_column(scan_batch, NOTICES_SCHEMA, text_or_empty())
    )
    return scanned.withColumn(
        "licenses", array_sort(array_distinct(confirmed["license"]))
    )


class _Scanner:
    """Serialisable license scanner that initialises its compressors lazily on the executors."""

    def __init__(self, templates: Sequence[Template], cues: str):
        self._templates = tuple(templates)
        self._cues = re.compile(cues, re.IGNORECASE)

    @cached_property
    def _matcher(self) -> LicenseMatcher:
        return LicenseMatcher(self._templates)

    @cached_property
    def _findings(self):
        """Cache findings per window, since a few notices account for most of those on the web."""
        return lru_cache(BLOCK_CACHE_SIZE)(
            lambda window: self._matcher.findings(window.split())
        )

    def notices(self, text: str) -> list[dict]:
        results, start = [], 0
        for end in BLOCK_END.finditer(text):
            if self._cues.search(text, start, end.start()):
                span = {"block_start": start, "block_end": end.start()}
                results += [
                    notice | span
                    for notice in self._in_block(text[start : end.start()])
                ]
            start = end.end()
        return results

    def _in_block(self, block: str) -> list[dict]:
        """Return the best finding per license, using unconfirmed ones only if none is confirmed."""
        findings = [
            finding
            for window in self._parts(block)
            for finding in self._findings(window)
        ]
        confirmed = [
            finding for finding in findings if finding["status"] != "unconfirmed"
        ]
        best_by_license = {}
        for finding in sorted(
            confirmed or findings, key=lambda item: -item["saved_bytes"]
        ):
            best_by_license.setdefault(finding["license"], finding)
        return list(best_by_license.values())

    def _parts(self, block: str) -> Iterator[str]:
        """Yield sliding windows short enough to detect a notice; at least one holds it in full."""
        tokens = tokenize(block)
        stride = self._matcher.longest + 8
        for start in range(0, max(1, len(tokens) - stride), stride):
            window = " ".join(tokens[start : start + 2 * stride])
            if len(tokens) <= 2 * stride or self._cues.search(window):
                yield window
