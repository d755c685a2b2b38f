"""Detect credentials by pattern matching and corpus frequency, using only native Spark expressions.

Regular expressions extract candidates, which are hashed before they leave the scan stage. Distinct repositories and
owners are counted per hash over the whole corpus. A candidate shared by many owners is a widely copied example; one
that is specific to an owner and looks random is treated as a live credential. This lets the patterns be broad.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.expressions import let, prefix_scan
from meterflow.llm.spreading import join_salted
from meterflow.session import stored


class SecretPattern(NamedTuple):
    """A regular expression whose leftmost non-overlapping matches are candidate secrets.

    :param group: the capture group containing the secret. It must end where the match ends.
    :param min_length: minimum secret length. A match with a shorter secret is dropped, but still consumes its text.
    :param is_base: whether matches are reported regardless of the verdict. Otherwise they are reported only if live.
    :param hints: optional prefilter substrings. A text that contains none of them cannot match and is skipped.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0
    is_base: bool = False
    hints: tuple[str, ...] = ()


_ASSIGNED_VALUE_PATTERN = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_VENDOR_PREFIXES = (
    r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|AIza"
)

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNED_VALUE_PATTERN}",
        2,
        8,
        True,
        (":", "="),
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", is_base=True, hints=("AKIA",)),
    SecretPattern("hex", r"[0-9a-f]{32,}", is_base=True),
    SecretPattern(
        "vendor",
        rf"(?<![A-Za-z0-9])(?:{_VENDOR_PREFIXES})[A-Za-z0-9_-]{{20,}}",
        hints=("_", "glpat-", "xox", "sk-", "AIza"),
    ),
    SecretPattern(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", hints=("eyJ",)
    ),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s+[A-Za-z-]+: \S+){0,2}[A-Za-z0-9+/=\s\\]++-----END [A-Z ]+-----",
        hints=("PRIVATE KEY",),
    ),
    SecretPattern(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6, hints=("://",)
    ),
    SecretPattern(
        "bearer", r"[Bb]earer\x20+([A-Za-z0-9+/_.=~-]+)", 1, 20, hints=("earer ",)
    ),
    SecretPattern(
        "named_key",
        rf"(?i)(pwd|passphrase|credentials?|(?:access|private|secret|signing)[_-]?key){_ASSIGNED_VALUE_PATTERN}",
        group=2,
        min_length=8,
        hints=(":", "="),
    ),
)

# Common placeholder values used instead of a real credential.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxxx|1234567|0000000"
_MIN_ENTROPY = 2.5


class Ownership(NamedTuple):
    """A document's owner and repository columns, and the minimum counts of both for a secret to be a copied example.

    Each repository belongs to one owner. All null owners count as one owner, and an owner's null repositories count as
    one repository.
    """

    owner: Column
    repository: Column
    example_owners: int = 3
    example_repositories: int = 5


def classify_candidates(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Classify each candidate in each row of ``docs (doc_id, text)``. No secret is stored or shuffled in plaintext.

    Returns one row per candidate with ``document`` (its ID and text hash), ``kind``, ``is_base``, the match's ``start``
    and ``end`` in code points, ``secret_bytes`` (the byte range of the secret itself), ``secret_sha256``, its
    ``n_owners`` and ``n_repositories`` in the corpus, and the ``verdict``: ``example``, ``live`` or ``placeholder``.
    Offsets are zero-based and end-exclusive.
    """
    text = F.col("text")
    matches = docs.select(
        _document_key(docs).alias("document"),
        F.xxhash64(ownership.owner).alias("owner"),
        F.xxhash64(ownership.repository).alias("repository"),
        F.inline(
            F.concat(
                *(
                    _extract_candidates(text, secret_pattern)
                    for secret_pattern in SECRET_PATTERNS
                )
            )
        ),
    )
    derived_cols = {
        "secret_sha256": F.sha2("secret", 256),
        "looks_live": _is_likely_secret(F.col("secret")),
    }
    candidates = stored(matches.withColumns(derived_cols).drop("secret"))
    frequencies = (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    has_many_owners = F.col("n_owners") >= ownership.example_owners
    has_many_repositories = F.col("n_repositories") >= ownership.example_repositories
    verdict = F.when(has_many_owners & has_many_repositories, "example").when(
        F.col("looks_live"), "live"
    )
    joined = join_salted(candidates, frequencies, "secret_sha256", "document")
    return joined.withColumn("verdict", verdict.otherwise("placeholder")).drop(
        "owner", "repository", "looks_live"
    )


def find_secrets(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (all base or live candidates) for each row of ``docs (doc_id, text)``.

    Each span has the columns of ``classify_candidates``. Spans of different kinds may overlap, and are sorted by start
    offset, then by their order in ``SECRET_PATTERNS``. A null or empty text has no spans. Duplicate rows are all
    returned, but count as one repository.
    """
    doc_keys = docs.select("doc_id", _document_key(docs).alias("document"))
    spans = F.coalesce("spans", F.array()).alias("spans")
    return doc_keys.join(
        _collect_reported_spans(docs, ownership), "document", "left"
    ).select("doc_id", spans)


def redact_secrets(
    docs: DataFrame, ownership: Ownership, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret that ``find_secrets`` reports in ``text`` with ``marker``. Overlapping secrets share one.

    In an assignment, only the value is redacted. All rows, other columns and null texts are preserved.
    """
    sorted_ranges = F.sort_array("spans.secret_bytes").alias("cuts")
    reported = stored(
        _collect_reported_spans(docs, ownership).select("document", sorted_ranges)
    )
    byte_ranges, text = reported["cuts"], docs["text"]
    redacted = F.when(
        byte_ranges.isNotNull(), _redact_spans(text, byte_ranges, marker)
    ).otherwise(text)
    joined = docs.join(reported, _document_key(docs) == reported["document"], "left")
    return (
        joined.drop(reported["document"]).withColumn("text", redacted).drop(byte_ranges)
    )


def _document_key(docs: DataFrame) -> Column:
    """Build the join key that matches spans to their row, even when IDs are null or duplicated."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def _collect_reported_spans(docs: DataFrame, ownership: Ownership) -> DataFrame:
    reported = classify_candidates(docs, ownership).filter(
        "is_base OR verdict = 'live'"
    )
    detail_cols = [
        name
        for name in reported.columns
        if name not in ("document", "start", "kind_order")
    ]
    spans = F.sort_array(F.collect_set(F.struct("start", "kind_order", *detail_cols)))
    return reported.groupBy("document").agg(spans.alias("spans"))


def _extract_candidates(text: Column, secret_pattern: SecretPattern) -> Column:
    """Extract the matches of one pattern. End offsets are prefix sums of the match and preceding gap lengths."""
    regex = F.lit(secret_pattern.pattern)

    def build_candidate(match_info: Column) -> Column:
        secret = match_info["secret"]
        end = match_info["end"]
        end_byte = match_info["end_byte"]
        return F.struct(
            F.lit(secret_pattern.name).alias("kind"),
            F.lit(SECRET_PATTERNS.index(secret_pattern)).alias("kind_order"),
            F.lit(secret_pattern.is_base).alias("is_base"),
            (end - F.length(match_info["match"])).alias("start"),
            end.alias("end"),
            F.struct(
                (end_byte - F.octet_length(secret)).alias("from"), end_byte.alias("to")
            ).alias("secret_bytes"),
            secret.alias("secret"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, secret_pattern.pattern), 1, F.size(matches))
        segments = F.zip_with(gaps, matches, lambda gap, match: F.concat(gap, match))
        match_infos = F.arrays_zip(
            matches.alias("match"),
            (
                F.regexp_extract_all(text, regex, secret_pattern.group)
                if secret_pattern.group
                else matches
            ).alias("secret"),
            prefix_scan(F.transform(segments, F.length)).alias("end"),
            prefix_scan(F.transform(segments, F.octet_length)).alias("end_byte"),
        )
        valid_matches = F.filter(
            match_infos,
            lambda info: F.length(info["secret"]) >= secret_pattern.min_length,
        )
        return F.when(F.size(matches) > 0, F.transform(valid_matches, build_candidate))

    may_match = reduce(
        lambda acc, hint: acc | text.contains(hint),
        secret_pattern.hints,
        F.lit(not secret_pattern.hints),
    )
    return F.coalesce(
        F.when(may_match, let(F.regexp_extract_all(text, regex, 0), locate_matches)),
        F.array(),
    )


def _is_likely_secret(secret: Column) -> Column:
    """Check that a secret contains no placeholder and has at least ``_MIN_ENTROPY`` bits of entropy per character."""
    distinct_chars = F.array_distinct(F.split(secret, ""))
    char_probs = F.transform(
        distinct_chars,
        lambda char: 1 - F.length(F.replace(secret, char)) / F.length(secret),
    )
    entropy = F.aggregate(
        char_probs, F.lit(0.0), lambda acc, prob: acc - prob * F.log2(prob)
    )
    return ~secret.rlike(_PLACEHOLDER_PATTERN) & (entropy >= _MIN_ENTROPY)


def _redact_spans(text: Column, byte_ranges: Column, marker: str) -> Column:
    """Replace the sorted ``byte_ranges`` of ``text`` with ``marker``.

    Slicing by byte rather than by character keeps this linear in the text length, regardless of the number of ranges.
    """

    def build_redacted_text(text_bytes: Column, max_ends: Column) -> Column:
        def build_segment(byte_range: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap = F.substr(
                text_bytes, prev_end + 1, byte_range["from"] - prev_end
            ).cast("string")
            return F.when(byte_range["from"] >= prev_end, F.concat(gap, F.lit(marker)))

        return F.concat_ws(
            "",
            F.transform(byte_ranges, build_segment),
            F.substr(text_bytes, F.array_max(max_ends) + 1).cast("string"),
        )

    max_ends = prefix_scan(byte_ranges["to"], F.greatest)
    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            max_ends, lambda ends: build_redacted_text(text_bytes, ends)
        ),
    )
