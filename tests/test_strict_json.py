"""Check that the JSON parser matches Python's on valid and malformed documents.

All documents and mutations are synthetic test data.
"""

import json
import math
import random

from herdflow.functions import strict_json
from herdflow.operators import messages
from tests import awkward_tables
from tests.helpers import make_input_df, message, collect_rows

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
MUTATION_TOKENS = [
    *"{}[],:\"\\ \t\n\x00\x0b0-+.eE/'",
    "NaN",
    "INF",
    "null",
    " ",
    "//",
    "}{",
    "]}",
]


def mutate_document(rng: random.Random, document: str) -> str:
    pos = rng.randrange(len(document) + 1)
    return (
        document[:pos]
        + rng.choice(["", *MUTATION_TOKENS])
        + document[pos + rng.choice([0, 1, 1, 9]) :]
    )


def classify_payload(payload: bytes) -> tuple[str, int | None]:
    if not payload:
        return "empty", None
    try:
        value = json.loads(payload.decode())
    except ValueError:
        return "undecodable", None
    return TYPE_NAMES[type(value)], len(value) if isinstance(value, dict) else None


def assert_classification_matches_python(spark, payloads: list[bytes]) -> None:
    log_df = make_input_df(
        spark, "sensor_messages", [message(*entry) for entry in enumerate(payloads)]
    )
    rows = collect_rows(messages.describe_payloads(log_df))
    assert len(rows) == len(payloads)
    for row in rows:
        payload = payloads[row["msg_offset"]]
        assert (row["outcome"], row["key_count"]) == classify_payload(payload), payload[
            :500
        ]
    for row in (
        messages.decode(log_df, ["cow_id"]).select("payload", "outcome").collect()
    ):
        assert row.outcome == classify_payload(bytes(row.payload))[0], row.payload[:500]


def test_mutated_document_classification_matches_python(spark):
    rng = random.Random(5)
    invalid_documents = [
        rng.choice(awkward_tables.INVALID_DOCUMENTS) for _ in range(6000)
    ]
    documents = invalid_documents + [awkward_tables.document(rng) for _ in range(3000)]
    assert_classification_matches_python(
        spark, [mutate_document(rng, text).encode() for text in documents]
    )


def test_edge_case_document_classification_matches_python(spark):
    documents = [
        '{"cow_id": "\\ud83d", "\\ud83d\\udc04": "\\u0000"}',
        '{"cow_id": 1e99999, "b": -0, "c": -0.0, "d": 1E-400, "e": 0e0}',
        '{"cow_id": ' + "9" * 300 + "}",
        '{"cow_id": ' + "[" * 200 + "]" * 200 + "}",
        '{"cow_id": "' + "x+I\\\\" * 50_000 + '"}',
        '{"unparsed": 1, "objects": [], "others": null}',
        '[{"cow_id": 1, "cow_id": 2}]',
    ]
    invalid_utf8 = [
        b'"\xed\xa0\x80"',
        b'"\xc0\xaf"',
        b'"\xf4\x90\x80\x80"',
        "{}".encode("utf-16"),
    ]
    assert_classification_matches_python(
        spark, [text.encode() for text in documents] + invalid_utf8
    )


def test_documents_exceeding_parser_limits_are_quarantined(spark):
    def make_documents(excess: int) -> list[str]:
        depth = 990 + 10 * excess
        digits = "9" * (1_000 + excess)
        key = "k" * (50_000 + excess)
        members = ['"a": ' + "[" * depth + "]" * depth, f'"a": {digits}', f'"{key}": 1']
        return [
            f'{{"cow_id": 1, "sensor_id_transformed": 1, {member}}}'
            for member in members
        ]

    log = [
        message(*entry) for entry in enumerate(make_documents(0) + make_documents(1))
    ]
    validated_df = messages.validate_messages(
        make_input_df(spark, "sensor_messages", log)
    ).orderBy("msg_offset")
    assert (
        validated_df.select("reason").collect()
        == [(None,)] * 3 + [("undecodable",)] * 3
    )


def test_values_preserve_json_type_and_precision(spark):
    rng = random.Random(6)
    tokens = [
        token for group in awkward_tables.EDGE_CASE_TOKENS.values() for token in group
    ]
    tokens += [
        "-9223372036854775808",
        "0.1000000000000000055511151231257827",
        "1" + "0" * 45,
    ]
    tokens += [
        repr(rng.uniform(-1, 1) * 10 ** rng.randrange(-25, 25)) for _ in range(500)
    ]
    log = [
        message(index, f'{{"value": {token}}}') for index, token in enumerate(tokens)
    ]
    converters = (
        strict_json.as_integer,
        strict_json.as_number,
        strict_json.as_boolean,
        strict_json.as_text,
    )
    decoded_df = messages.decode(
        make_input_df(spark, "sensor_messages", log), ["value"]
    )
    typed_df = decoded_df.select(
        "msg_offset",
        *(convert(messages.get_json_field("value")) for convert in converters),
    )
    for index, *actual in typed_df.collect():
        value = json.loads(tokens[index])
        assert actual == [
            value if type(value) is int and -(2**63) <= value < 2**63 else None,
            (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            ),
            value if type(value) is bool else None,
            value if type(value) is str else None,
        ]
