"""Detect each file's licence from its own notices, falling back to the nearest enclosing folder with licence files.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors. The templates form the search corpus,
so they determine the inverse document frequencies, and their small inverted index is serialised with the tasks. Texts
are scanned once, map-side; only paths are shuffled.

Both whole passages and template-length sliding windows are compared; the windows exclude text surrounding a notice.
SPDX expressions are matched operand by operand. An unrecognised notice yields NOASSERTION, so a file with an unknown
licence never inherits its folder's licence.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortlens.execution import checkpoint
from cohortlens.llm.batches import Batches, map_batches, slice_batches
from cohortlens.llm.license_templates import CITATIONS, TEMPLATES, LicenseTemplate
from cohortlens.llm.rows import sanitize_utf8
from cohortlens.operators.rollup import join_summary, summarise

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"

# Code, data and media file extensions. These files may mention licences but never set their folder's licence.
_NON_LICENSE_EXTENSIONS = """bat c cc cfg class clj cmake cpp cs css csv cxx dart ex exs gif go gradle h hpp hs ini ipynb java
    jpeg jpg js json jsx kt lua m mjs ml o php pl pm png proto ps1 py pyc pyi r rb rs scala scss sh sql svg swift toml
    ts tsx vue xml yaml yml""".split()

# Matches LICENSE, LICENSE.GPL, COPYING3, License-MIT.md and MIT-LICENSE, but not license_check.py.
LICENSE_FILE_PATTERN = (
    rf"(^|/)(?![^/]*\.(?i:{'|'.join(_NON_LICENSE_EXTENSIONS)})$)"
    r"((?i:(un)?licen[cs]es?|copying)|[^/]+[-_]LICEN[CS]E)((?i:[-_. ]|v?\d)[^/]*)?$"
)

# Prefilter: only passages containing one of these keywords are compared with the templates.
LICENSE_KEYWORDS = (
    r"licen[cs]|copyright|rights|permission|redistribut|endorse|warrant|public domain|creative commons"
    r"|gpl|\bcc0|\bcc[ -]by"
)

# Generic words, mostly referring to the licensed work, that do not help identify a licence.
_STOP_WORDS = frozenset(
    """a an are article code content document documentation file files is its library page program project site
    software text the these this work""".split()
)

# Maximum number of terms by which a window may exceed its template's length.
_SLACK = 2

_KEYWORD_PATTERN = re.compile(LICENSE_KEYWORDS, re.I)
_TERM_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_VERSION_AFFIX_PATTERN = re.compile(r"v(?=\.? ?\d)|(?<=\d)\.0\b")
_LEGACY_LGPL_PATTERN = re.compile(r"library(?=\W+general)")
_CITATION_PATTERN = re.compile(
    "|".join(r"\W+".join(re.findall(r"\w+", text.lower())) for text in CITATIONS)
)
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:(?:can)?not|never|no\s+longer|nor)|n['’]t)\s+(?!only)(?:\w+\s+){0,2}under"
    r"(?:\s(?!but\b)[\w-]+(?:\.\d+)*){0,12}"
)
_SPDX_PATTERN = re.compile(r"spdx-licen[cs]e-identifier:([\w.+:() \t-]*[\w+)])", re.I)
_SPDX_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")
_SPDX_RANGE_PATTERN = re.compile(r"(?:-only|-or-later|\+)$", re.I)

# Patterns for generic licence grants and for explicit grants that name a licence.
_GRANT_PATTERN = re.compile(
    r"licen[cs]ed\s+under|(?:distribute|release|provided|available|published|modify|governed|subject)[^.]{0,60}?"
    r"\b(?:under|by|to)\s+(?:an?|the)\b[^.]{0,80}?licen[cs]e"
)
_NAMED_GRANT_PATTERN = re.compile(
    r"(?:licen[cs]ed|released)\s+under\s+the\s+(?:terms\s+of\s+the\s+)?"
    r"((?:(?!terms|same)[\w.-]+\s+){1,5}?)licen[cs]e\b"
)
_PARAGRAPH_END_PATTERN = re.compile(r"\n(?:[^\w\n]*\n)+")
_SENTENCE_END_PATTERN = re.compile(r"(?<=\w\w|\d\)|.\d)[.;!?]\s+")


class LicenseMatch(NamedTuple):
    """A detected licence. Fields are ordered so that better matches compare greater."""

    is_grant: bool
    similarity: float
    license: str


def _mask_matches(pattern: re.Pattern, text: str) -> str:
    return pattern.sub(lambda found: " " * len(found[0]), text)


def _terms_by_position(lowercase_text: str) -> dict[int, str]:
    """Tokenise lowercase text into normalised terms, keyed by character offset."""
    normalised = _mask_matches(
        _VERSION_AFFIX_PATTERN,
        _LEGACY_LGPL_PATTERN.sub("lesser ", lowercase_text.replace("licenc", "licens")),
    )
    return {
        match.start(): term
        for match in _TERM_PATTERN.finditer(normalised)
        if (term := match[0]) not in _STOP_WORDS
    }


def _count_terms(text: str) -> Counter[str]:
    """Count words and versions, normalising 'v3' and '3.0' to '3', 'licence' to 'license', and the old LGPL name."""
    return Counter(_terms_by_position(text.lower()).values())


def _find_unknown_grants(
    text: str, matched_mask: np.ndarray, pattern: re.Pattern
) -> list[LicenseMatch]:
    """Return NOASSERTION for each grant whose span (or licence name, if captured) overlaps no template match."""
    spans = (slice(*grant.span(pattern.groups)) for grant in pattern.finditer(text))
    return [
        LicenseMatch(True, 0.0, UNRECOGNISED)
        for span in spans
        if not matched_mask[span].any()
    ]


def _combine_matches(found: Sequence[LicenseMatch]) -> LicenseMatch | None:
    return (
        found[0]._replace(
            license=" AND ".join(sorted(match.license for match in found))
        )
        if found
        else None
    )


def _candidate_paragraph_runs(text: str) -> Iterator[list[str]]:
    """Yield every run of consecutive paragraphs that contain a licence keyword."""
    for has_keyword, run in groupby(
        _PARAGRAPH_END_PATTERN.split(text),
        lambda paragraph: bool(_KEYWORD_PATTERN.search(paragraph)),
    ):
        if has_keyword:
            yield list(run)


def _line_offsets(lines: Sequence[str], start_offset: int) -> list[int]:
    return list(accumulate((len(line) + 1 for line in lines), initial=start_offset))


def candidate_passages(paragraphs: Sequence[str]) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, passage)`` for each candidate notice: the whole run, its paragraphs, lines and sentences."""
    yield 0, "\n".join(paragraphs)
    for paragraph_start, paragraph in zip(_line_offsets(paragraphs, 0), paragraphs):
        lines = paragraph.split("\n")
        line_starts = _line_offsets(lines, paragraph_start)
        keyword_indices = [
            i for i, line in enumerate(lines) if _KEYWORD_PATTERN.search(line)
        ]
        keyword_span = line_starts[keyword_indices[0]], "\n".join(
            lines[keyword_indices[0] : keyword_indices[-1] + 2]
        )
        for start, passage in (
            (paragraph_start, paragraph),
            keyword_span,
            *((line_starts[i], lines[i]) for i in keyword_indices),
        ):
            yield start, passage
            offsets = [
                0,
                *(
                    boundary.end()
                    for boundary in _SENTENCE_END_PATTERN.finditer(passage)
                ),
            ]
            sentences = zip(offsets, _SENTENCE_END_PATTERN.split(passage))
            yield from (
                (start + offset, sentence)
                for offset, sentence in sentences
                if _KEYWORD_PATTERN.search(sentence)
            )


class TemplateIndex:
    """Inverted index mapping each term to the templates containing it and its normalised TF-IDF weight in each."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._templates = list(templates)
        self._names = [set(_count_terms(template.required)) for template in templates]
        self._required = [name_terms - {"version"} for name_terms in self._names]
        template_term_counts = [_count_terms(template.text) for template in templates]
        self._frequencies = Counter(
            term for term_counts in template_term_counts for term in term_counts
        )
        self._lengths = [term_counts.total() for term_counts in template_term_counts]
        self._vectors = [
            self._unit_vector(term_counts) for term_counts in template_term_counts
        ]
        postings = defaultdict(list)
        for template_id, vector in enumerate(self._vectors):
            for term, weight in vector.items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def _unit_vector(self, term_counts: Counter[str]) -> dict[str, float]:
        smoothed_corpus_size = len(self._templates) + 1
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(smoothed_corpus_size / (self._frequencies[term] + 1)))
            for term, count in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def similarities(self, passage: str) -> np.ndarray:
        """Return the cosine similarity to each template. Out-of-vocabulary terms lower every score."""
        scores = np.zeros(len(self._templates))
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                scores[template_ids] += weight * weights
        return scores

    def _windows(
        self, terms: Sequence[str], min_similarity: float
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(template_id, start, stop)`` for windows with enough term overlap and a template term at each end."""
        term_positions = defaultdict(list)
        for pos, term in enumerate(terms):
            if term in self._postings:
                term_positions[term].append(pos)

        # Prune by upper bound: cosine similarity cannot exceed the norm of the template vector over the shared terms.
        min_squared_norm = min_similarity**2 - 1e-9
        squared_norms = np.zeros(len(self._templates))
        for term in term_positions:
            template_ids, weights = self._postings[term]
            squared_norms[template_ids] += weights**2
        for template_id in np.flatnonzero(squared_norms >= min_squared_norm):
            if not self._required[template_id] <= term_positions.keys():
                continue
            vector, length = self._vectors[template_id], self._lengths[template_id]
            hit_positions = sorted(
                pos for term in vector for pos in term_positions.get(term, ())
            )
            prefix_sums = [
                0.0,
                *accumulate(vector[terms[pos]] ** 2 for pos in hit_positions),
            ]
            for start_idx, start in enumerate(hit_positions):
                for end_idx in {
                    bisect_left(hit_positions, start + length + slack)
                    for slack in range(_SLACK + 1)
                }:
                    if (
                        prefix_sums[end_idx] - prefix_sums[start_idx]
                        >= min_squared_norm
                    ):
                        yield template_id, start, hit_positions[end_idx - 1] + 1

    def _window_similarity(
        self, terms: Sequence[str], template_id: int, start: int, stop: int
    ) -> float:
        """Return the cosine similarity, or zero for a bare mention with under half of the template's non-name terms.

        Out-of-vocabulary words before the licence name, as in 'under the permissive MIT License', are ignored.
        """
        vector = self._vectors[template_id]
        name_terms = self._names[template_id]
        name_start = next(
            (pos for pos in range(start, stop) if terms[pos] in name_terms), start
        )
        window_counts = Counter(
            [
                *(term for term in terms[start:name_start] if term in self._postings),
                *terms[name_start:stop],
            ]
        )
        context_terms = vector.keys() - name_terms
        is_notice = self._templates[template_id].fallback or 2 * len(
            context_terms & window_counts.keys()
        ) >= max(len(context_terms), 1)
        if not is_notice or not self._required[template_id] <= window_counts.keys():
            return 0.0
        return round(
            sum(
                weight * vector.get(term, 0.0)
                for term, weight in self._unit_vector(window_counts).items()
            ),
            9,
        )

    def _hits(
        self, paragraphs: Sequence[str], min_similarity: float
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield ``(template_id, score, start, end)`` for every matching passage or window."""
        for start, passage in dict.fromkeys(candidate_passages(paragraphs)):
            scores = self.similarities(passage).round(9)
            for template_id in np.flatnonzero(scores >= min_similarity):
                if self._required[template_id] <= _count_terms(passage).keys():
                    yield template_id, float(scores[template_id]), start, start + len(
                        passage
                    )
        terms_by_offset = _terms_by_position("\n".join(paragraphs))
        offsets = list(terms_by_offset)
        terms = list(terms_by_offset.values())
        for template_id, start, stop in self._windows(terms, min_similarity):
            if (
                score := self._window_similarity(terms, template_id, start, stop)
            ) >= min_similarity:
                yield template_id, score, offsets[start], offsets[stop - 1] + len(
                    terms[stop - 1]
                )

    def _operand(self, spdx_id: str, min_similarity: float) -> LicenseMatch:
        """Match an SPDX identifier to the closest template containing all its terms, so MIT-0 does not match MIT."""
        passage = f"SPDX-License-Identifier: {_SPDX_RANGE_PATTERN.sub('', spdx_id)}"
        terms = _count_terms(passage).keys()
        scores = self.similarities(passage).round(9)
        candidates = (
            LicenseMatch(
                True, float(scores[template_id]), self._templates[template_id].license
            )
            for template_id in np.flatnonzero(scores >= min_similarity)
            if self._required[template_id] <= terms <= self._vectors[template_id].keys()
        )
        return max(candidates, default=LicenseMatch(True, 0.0, UNRECOGNISED))

    def _expression(self, expression: str, min_similarity: float) -> list[LicenseMatch]:
        """Parse an SPDX expression into one match per AND operand.

        An expression containing OR is returned as a single match. WITH exceptions are preserved verbatim.
        """
        tokens, scores = [], [0.0]
        for token in _SPDX_TOKEN_PATTERN.findall(expression):
            if token.upper() in ("AND", "OR", "WITH", "(", ")"):
                tokens.append(token.upper())
            elif tokens[-1:] == ["WITH"]:
                tokens.append(token)
            elif tokens and tokens[-1] not in ("AND", "OR", "("):
                break
            else:
                _, score, spdx_id = self._operand(token, min_similarity)
                tokens.append(spdx_id)
                scores.append(score)
        normalised = " ".join(tokens).replace("( ", "(").replace(" )", ")")
        operands = (
            [f"({normalised})"]
            if "OR" in tokens
            else re.sub("[()]", "", normalised).split(" AND ")
        )
        return [
            LicenseMatch(True, max(scores), operand or UNRECOGNISED)
            for operand in operands
        ]

    def matches(self, text: str, min_similarity: float) -> list[LicenseMatch]:
        """Return one match per licence in the text, best first. Overlaps resolve to the best, then longest, match."""
        candidates = [
            match
            for expression in _SPDX_PATTERN.findall(text)
            for match in self._expression(expression, min_similarity)
        ]
        generic_grants = []
        for paragraphs in _candidate_paragraph_runs(
            _NEGATION_PATTERN.sub(
                " ", _CITATION_PATTERN.sub(" ", _SPDX_PATTERN.sub(" ", text).lower())
            )
        ):
            hits = [
                (
                    LicenseMatch(
                        not self._templates[template_id].fallback,
                        score,
                        self._templates[template_id].license,
                    ),
                    start,
                    end,
                )
                for template_id, score, start, end in self._hits(
                    paragraphs, min_similarity
                )
            ]
            matched_mask = np.zeros(_line_offsets(paragraphs, 0)[-1], bool)
            for match, start, end in sorted(
                hits, key=lambda hit: (hit[0][:2], hit[2] - hit[1]), reverse=True
            ):
                if not matched_mask[start:end].any():
                    matched_mask[start:end] = True
                    candidates.append(match)
            candidates += _find_unknown_grants(
                "\n".join(paragraphs), matched_mask, _NAMED_GRANT_PATTERN
            )
            generic_grants += _find_unknown_grants(
                "\n".join(paragraphs), matched_mask, _GRANT_PATTERN
            )
        # Full licence texts contain many generic grant phrases, so use them only if no other grant was found.
        if not any(match.is_grant for match in candidates):
            candidates += generic_grants
        candidates.sort(key=lambda match: match[:2], reverse=True)
        best_by_license = {}
        for match in candidates:
            if match.is_grant == candidates[0].is_grant:
                best_by_license.setdefault(match.license, match)
        return list(best_by_license.values())

    def best_match(self, text: str, min_similarity: float) -> LicenseMatch | None:
        """Return the top result of :meth:`matches`, labelled with all matched licences, sorted and joined by AND."""
        return _combine_matches(self.matches(text, min_similarity))


def detect_licenses(
    files_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Scan each row's ``text`` and return ``doc_id``, ``path``, ``declared_license``, ``similarity`` and ``terms``.

    ``terms`` lists the licences of all notices in the text, ``declared_license`` joins them with AND, and
    ``similarity`` is the best match's score. An SPDX expression containing OR is a single parenthesised term.
    Unrecognised licences are reported as NOASSERTION with similarity 0.
    """
    index = TemplateIndex(templates)

    def detect_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            candidate_texts = pc.if_else(
                pc.match_substring_regex(
                    batch["text"], LICENSE_KEYWORDS, ignore_case=True
                ),
                batch["text"],
                None,
            )
            matches_per_row = [
                index.matches(text, min_similarity) if text else []
                for text in candidate_texts.to_pylist()
            ]
            best_matches = list(map(_combine_matches, matches_per_row))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "path")},
                    "declared_license": pa.array(
                        [match and match.license for match in best_matches], pa.string()
                    ),
                    "similarity": pa.array(
                        [match and match.similarity for match in best_matches],
                        pa.float64(),
                    ),
                    "terms": pa.array(
                        [
                            [match.license for match in matches]
                            for matches in matches_per_row
                        ],
                        pa.list_(pa.string()),
                    ),
                }
            )

    input_df = files_df.select(
        col("doc_id").cast("bigint"), "path", sanitize_utf8("text")
    )
    schema = "doc_id bigint, path string, declared_license string, similarity double, terms array<string>"
    return map_batches(input_df, detect_partition, schema)


def inherit_licenses(detected_df: DataFrame) -> DataFrame:
    """Add ``license`` (declared, or else from the nearest licensed folder) and ``inherited_from`` (that folder).

    A folder's licence comes from its files with names like LICENSE or COPYING. Multiple licences are joined by AND.
    If none is recognised, the folder gets NOASSERTION so that it does not wrongly inherit its parent's licence.
    Folder paths have leading and trailing slashes. Ancestors are looked up once per distinct folder.
    """
    segments_expr = "filter(slice(split(path, '/'), 1, size(split(path, '/')) - 1), part -> part NOT IN ('', '.'))"
    files_df = checkpoint(
        detected_df.withColumn(
            "folder", expr(f"nvl2(path, concat_ws('/', '', {segments_expr}, ''), NULL)")
        )
    )
    licenses_expr = (
        "array_join(sort_array(array_distinct(flatten(collect_set(terms)))), ' AND ')"
    )
    folder_licenses_df = summarise(
        files_df.filter(col("path").rlike(LICENSE_FILE_PATTERN)).withColumnRenamed(
            "folder", "ancestor"
        ),
        ["ancestor"],
        {"terms": f"coalesce(nullif({licenses_expr}, ''), '{UNRECOGNISED}')"},
    )
    depths_expr = "sequence(1, size(split(folder, '/')) - 1)"
    ancestors_expr = (
        f"transform({depths_expr}, depth -> substring_index(folder, '/', depth) || '/')"
    )
    ancestors_df = (
        files_df.select("folder")
        .dropna()
        .distinct()
        .selectExpr("folder", f"explode({ancestors_expr}) AS ancestor")
    )
    licensed_ancestors_df = join_summary(ancestors_df, folder_licenses_df, ["ancestor"])
    nearest_ancestor_df = summarise(
        licensed_ancestors_df, ["folder"], {"nearest": "max(struct(ancestor, terms))"}
    )
    return join_summary(files_df, nearest_ancestor_df, ["folder"], "left").selectExpr(
        *detected_df.drop("terms").columns,
        "coalesce(declared_license, nearest.terms) AS license",
        "IF(declared_license IS NULL, nearest.ancestor, NULL) AS inherited_from",
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Run :func:`detect_licenses` then :func:`inherit_licenses` on files with ``doc_id``, ``path`` and ``text``.

    Returns one row per input row, including duplicates, so empty input gives empty output. Other columns are ignored.
    Null or empty text declares no licence, and a row with a null path neither inherits nor sets a folder's licence.
    ``license`` is null if none is declared or inherited. Long texts are scanned in full, but only passages containing
    a licence keyword are compared with the templates.
    """
    return inherit_licenses(detect_licenses(files_df, templates, min_similarity))
