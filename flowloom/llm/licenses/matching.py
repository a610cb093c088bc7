"""License matching: rank templates by compression savings on a block, then verify them in order."""

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import takewhile

import zstandard

from flowloom.llm.licenses.templates import Template

# A version number is a single token, so 2.1 never matches 2.
TOKEN_PATTERN = re.compile(r"(\d+(?:\.\d+)+|[^\W_]+)([.!?;]\s)?")
SENTENCE_END = "."

# These words negate a notice when inserted up to NEGATION_WINDOW words before a required phrase,
# within the same sentence.
NEGATIONS = frozenset(
    {"no", "not", "never", "neither", "nor", "cannot", "isn", "aren", "wasn"}
)
NEGATION_WINDOW = 6

# Report an unconfirmed block if a template saves at least this fraction of what it saves on itself.
MIN_SIMILARITY = 0.4


def tokenize(text: str) -> list[str]:
    """Split text into lowercase tokens, dropping punctuation, comment markers and line breaks.

    A trailing ".0" is removed, so 3.0 equals 3. Sentence-final tokens get a `SENTENCE_END` suffix.
    """
    matches = TOKEN_PATTERN.findall(text.lower())
    return [
        word.removesuffix(".0") + SENTENCE_END * bool(punct) for word, punct in matches
    ]


def build_prefilter_pattern(templates: Sequence[Template]) -> str:
    """Build a regex that, ignoring case, matches every text in which a template can be confirmed.

    It accepts all spellings that `tokenize` treats as equal, and works in both Python and Arrow.
    """
    patterns = set()
    for words, required_spans in map(_parse_template, templates):
        phrase = max((words[start:end] for start, end in required_spans), key=len)
        patterns.add(r"[\W_]*".join(map(_spelling_pattern, phrase)))
    return "|".join(sorted(patterns))


class CompressionSizer:
    """Measures compressed size using a text as a raw dictionary, tuned for very short matches."""

    def __init__(self, words: Sequence[str]):
        # Zstandard ignores dictionaries smaller than eight bytes.
        content = _encode_words(words).rjust(16, b"\1")
        self._encoder = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                19, source_size=4096
            ),
        )

    def size(self, words: Sequence[str]) -> int:
        # Zero padding always compresses, so even a very short block is never stored raw.
        return len(self._encoder.compress(_encode_words(words) + bytes(64)))


class CompiledTemplate:
    """A template prepared for matching."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words, self.deciding = _parse_template(template)
        self.phrases = [self.words[start:end] for start, end in self.deciding]
        self.sizer = CompressionSizer(self.words)

    def may_be_in(self, encoded_block: bytes) -> bool:
        """Return whether a block contains every phrase required to confirm this template."""
        return all(_encode_words(phrase) in encoded_block for phrase in self.phrases)

    def compare(self, tokens: list[str]) -> tuple[dict, slice]:
        """Return the `status`, `missing` and `added` words of the best match, and its token span.

        Unrelated text may align better than the notice itself, so if the best match is
        unconfirmed, each occurrence of the first required phrase is tried as well.
        """
        best = self._judge(
            tokens, _find_matching_runs(self.words, _strip_sentence_ends(tokens))
        )
        if best[0]["status"] != "unconfirmed":
            return best
        fallbacks = (self._judge(tokens, matches) for matches in self._anchored(tokens))
        return next(
            (result for result in fallbacks if result[0]["status"] != "unconfirmed"),
            best,
        )

    def _anchored(self, tokens: list[str]) -> Iterator[list[Match]]:
        """For each occurrence of the first required phrase, yield the matches in its sentence."""
        words, (start, end) = _strip_sentence_ends(tokens), self.deciding[0]
        boundaries = [
            pos + 1 for pos, token in enumerate(tokens) if token.endswith(SENTENCE_END)
        ]
        for pos in range(len(words)):
            phrase_end = pos + end - start
            if phrase_end > pos and words[pos:phrase_end] == self.phrases[0]:
                left = max((bound for bound in boundaries if bound <= pos), default=0)
                right = min(
                    (bound for bound in boundaries if bound >= phrase_end),
                    default=len(words),
                )
                yield [
                    *_find_matching_runs(self.words[:start], words[left:pos], 0, left),
                    Match(start, pos, end - start),
                    *_find_matching_runs(
                        self.words[end:], words[phrase_end:right], end, phrase_end
                    ),
                ]

    def _judge(self, tokens: list[str], matches: list[Match]) -> tuple[dict, slice]:
        words = _strip_sentence_ends(tokens)
        if not matches:
            return {"status": "unconfirmed", "missing": self.words, "added": []}, slice(
                0, 0
            )
        alignment = {
            a + offset: b + offset for a, b, size in matches for offset in range(size)
        }
        match_span = slice(matches[0].b, matches[-1].b + matches[-1].size)
        matched = set(alignment.values())
        missing = [word for pos, word in enumerate(self.words) if pos not in alignment]
        added = [
            words[pos]
            for pos in range(match_span.start, match_span.stop)
            if pos not in matched
        ]

        def is_phrase_confirmed(start: int, end: int) -> bool:
            if not any(a <= start and end <= a + size for a, _, size in matches):
                return False
            window = range(max(0, alignment[start] - NEGATION_WINDOW), alignment[start])
            preceding = takewhile(
                lambda pos: not tokens[pos].endswith(SENTENCE_END), reversed(window)
            )
            return not any(
                words[pos] in NEGATIONS for pos in preceding if pos not in matched
            )

        if not all(is_phrase_confirmed(*span) for span in self.deciding):
            status = "unconfirmed"
        else:
            status = "reworded" if missing or added else "verbatim"
        return {"status": status, "missing": missing, "added": added}, match_span


class LicenseMatcher:
    """Finds license notices in a block, trying templates in order of compression savings."""

    def __init__(self, templates: Sequence[Template]):
        self._notices = [CompiledTemplate(template) for template in templates]
        self._plain = CompressionSizer([])
        self.longest = max(len(template.words) for template in self._notices)

    def findings(self, tokens: list[str]) -> list[dict]:
        """Return all confirmed notices, falling back to the best template if it is similar enough.

        A block may contain several notices, so each confirmed one is removed before re-ranking.
        """
        confirmed = []
        while tokens and (best := self._best(tokens)):
            finding, span = best
            if finding["status"] == "unconfirmed":
                return confirmed or [finding]
            confirmed.append(finding)
            tokens = [*tokens[: span.start], *finding["added"], *tokens[span.stop :]]
        return confirmed

    def _best(self, tokens: list[str]) -> tuple[dict, slice] | None:
        words = _strip_sentence_ends(tokens)
        baseline_size = self._plain.size(words)
        savings = [
            baseline_size - template.sizer.size(words) for template in self._notices
        ]
        encoded_block = _encode_words(words)
        fallback = None
        for rank, saved_bytes in enumerate(sorted(set(savings), reverse=True), 1):
            tied = [
                template
                for template, saving in zip(self._notices, savings)
                if saving == saved_bytes
            ]
            for template in tied:
                is_similar = rank == 1 and self._resembles(template, saved_bytes)
                if not is_similar and not template.may_be_in(encoded_block):
                    continue
                comparison, span = template.compare(tokens)
                finding = {
                    "license": template.license,
                    "rank": rank,
                    "saved_bytes": saved_bytes,
                }
                if comparison["status"] != "unconfirmed":
                    return finding | comparison, span
                if is_similar:
                    fallback = fallback or (finding | comparison, span)
        return fallback

    def _resembles(self, template: CompiledTemplate, saved_bytes: int) -> bool:
        self_savings = self._plain.size(template.words) - template.sizer.size(
            template.words
        )
        return saved_bytes > 0 and saved_bytes >= MIN_SIMILARITY * self_savings


def _parse_template(template: Template) -> tuple[list[str], list[tuple[int, int]]]:
    """Return a template's words and required spans. Without brackets, all words are required."""
    words, required_spans = [], []
    for index, part in enumerate(re.split(r"[\[\]]", template.wording)):
        start = len(words)
        words += _strip_sentence_ends(tokenize(part))
        if index % 2:
            required_spans.append((start, len(words)))
    return words, required_spans or [(0, len(words))]


def _spelling_pattern(word: str) -> str:
    """Build a regex for the spellings that `tokenize` normalises to `word`.

    `tokenize` drops a number's ".0", and turns a dotted capital I into an "i" that ends the token.
    """
    if word.endswith("i"):
        return f"{re.escape(word[:-1])}[iİ]"
    return re.escape(word) + r"(?:\.0)?" * word[-1].isdecimal()


def _find_matching_runs(
    a: list[str], b: list[str], a_offset: int = 0, b_offset: int = 0
) -> list[Match]:
    """Return the runs of words common to two sequences, with positions shifted by the offsets."""
    *runs, _ = SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
    return [Match(a_offset + run.a, b_offset + run.b, run.size) for run in runs]


def _strip_sentence_ends(tokens: Sequence[str]) -> list[str]:
    return [token.removesuffix(SENTENCE_END) for token in tokens]


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()
