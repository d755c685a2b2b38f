"""Encoding and decoding of stream payloads (base64-encoded UTF-8 JSON), and typed accessors for parsed JSON values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.expressions import let, prefix_scan

_LAYER_DEPTH = 400

# Matches a string literal, a bracket, or a run of any other characters.
_JSON_TOKEN_PATTERN = r"""(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"?|[\[\]{}]|[^"\[\]{}]++"""


def encode_payload(text: Column) -> Column:
    """Encode text as base64 without line breaks."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def payload_bytes(payload: Column) -> Column:
    """Decode strict, padded base64 to bytes; null if the payload is invalid.

    Spark tolerates whitespace and missing padding. Both are detected by checking for three bytes per four characters.
    """
    padding = (
        F.when(payload.endswith("=="), 2).when(payload.endswith("="), 1).otherwise(0)
    )
    expected_length = F.octet_length(payload) / 4 * 3 - padding
    return let(
        F.try_to_binary(payload, F.lit("base64")),
        lambda data: F.when(F.octet_length(data) == expected_length, data),
    )


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8; null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def parse_json(text: Column) -> Column:
    """Parse text into a variant; null unless it is exactly one JSON value.

    Spark's parser is limited to 1,000 nesting levels. For deeper documents, containers nested beyond ``_LAYER_DEPTH``
    levels are validated separately and stored in the variant as JSON-encoded strings.
    """
    return let(
        text,
        lambda source: F.coalesce(
            _parse_json_strict(source),
            let(_quote_deep_values(source), _parse_json_strict),
        ),
    )


def _parse_json_strict(source: Column) -> Column:
    """Parse JSON, rejecting the trailing content that Spark would otherwise ignore. The text is wrapped in an array
    with its own hash as a sentinel, which parses as the second element only if nothing follows the first value.
    """
    sentinel = F.xxhash64(source)
    return let(
        F.try_parse_json(
            F.concat(
                F.lit("["), source, F.lit(","), sentinel.cast("string"), F.lit("]")
            )
        ),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def _quote_deep_values(source: Column) -> Column:
    """Rewrite deeply nested containers as JSON strings; null if there are none or the JSON is invalid at any depth.

    Tokens are grouped into layers by depth. Each layer must parse on its own, as an array of its outermost containers
    with an empty array as the placeholder for each container of the next layer.
    """

    def depth_delta(token: Column) -> Column:
        return token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")

    def assign_layer(token: Column, depth_after: Column) -> Column:
        level = depth_after - (depth_delta(token) >= 0).cast("int")
        edge = F.when(level % _LAYER_DEPTH == 0, depth_delta(token)).otherwise(0)
        return F.struct(
            token.alias("text"),
            (level / _LAYER_DEPTH).cast("int").alias("layer"),
            edge.alias("edge"),
        )

    def render_for_layer(layer: Column, token: Column) -> Column:
        token_text = F.when(
            token["edge"] == 1, F.concat(F.lit(","), token["text"])
        ).otherwise(token["text"])
        return F.when(token["layer"] == layer, token_text).when(
            (token["layer"] == layer + 1) & (token["edge"] == 1), "[]"
        )

    def quote_token(token: Column) -> Column:
        escaped = F.regexp_extract(
            F.to_json(F.array(token["text"])), r'(?s)\["(.*)"]', 1
        )
        open_quote, close_quote = (
            F.when((token["layer"] == 1) & (token["edge"] == edge), '"')
            for edge in (1, -1)
        )
        return F.when(
            token["layer"] > 0, F.concat_ws("", open_quote, escaped, close_quote)
        ).otherwise(token["text"])

    def rewrite(tokens: Column) -> Column:
        def is_valid_layer(layer: Column) -> Column:
            parts = F.transform(tokens, lambda token: render_for_layer(layer, token))
            return F.try_parse_json(
                F.concat_ws("", F.lit("[0"), parts, F.lit("]"))
            ).isNotNull()

        max_layer = F.array_max(tokens["layer"])
        can_rewrite = (max_layer > 0) & F.forall(
            F.sequence(F.lit(0), max_layer), is_valid_layer
        )
        return F.when(can_rewrite, F.concat_ws("", F.transform(tokens, quote_token)))

    tokens = F.when(
        F.octet_length(source) > 2 * _LAYER_DEPTH,
        F.regexp_extract_all(source, F.lit(_JSON_TOKEN_PATTERN), 0),
    )
    return let(
        let(
            tokens,
            lambda matches: F.zip_with(
                matches, prefix_scan(F.transform(matches, depth_delta)), assign_layer
            ),
        ),
        rewrite,
    )


def members(value: Column) -> Column:
    """Cast a JSON object to a map of variants; null for any other value."""
    return value.try_cast("map<string, variant>")


def items(value: Column) -> Column:
    """Cast a JSON array to an array of variants; null for any other value."""
    return value.try_cast("array<variant>")


def _cast_if_type(value: Column, type_pattern: str, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(rf"\A({type_pattern})"),
        value.try_cast(data_type),
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string; null for any other value."""
    return _cast_if_type(value, "STRING", "string")


def json_boolean(value: Column) -> Column:
    """Extract a JSON boolean; null for any other value."""
    return _cast_if_type(value, "BOOLEAN", "boolean")


def json_integer(value: Column) -> Column:
    """Extract a JSON number written without a fraction or exponent; null for any other value."""
    return _cast_if_type(value, "BIGINT", "bigint")


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double; null for any other value, including numeric strings."""
    return _cast_if_type(value, "BIGINT|DECIMAL|DOUBLE", "double")


def is_missing_or_null(value: Column) -> Column:
    """Check whether a member is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)
