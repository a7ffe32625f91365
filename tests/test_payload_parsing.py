"""Fuzz tests that compare response body parsing with a strict reference JSON parser."""

import json
import random

from hazeline.operators import payloads
from tests.builders import bag, collect_by_key, location, response, table

VALID_BODY = (
    '{"coord":{"lon":7.5},"list":[{"main":{"aqi":2},'
    '"components":{"co":1.1,"pm2_5":11.5,"pm10":"30.2"},"dt":1743454800},{"dt":1}],"n":[1]}'
)
MUTATION_CHARS = [*"{}[]\",:\\ \n\t-+.e0159'/\x00é"]
MUTATION_CHARS += ["null", "true", "NaN", '"x":', "[]", "{}", "\\ud800"]
EXTREME_BODIES = [
    "[" * 400 + "]" * 400,
    "[" * 100_000,
    VALID_BODY.replace("11.5", "1e999"),
    VALID_BODY.replace("11.5", "9" * 500),
    VALID_BODY.replace("11.5", '"1e-999"'),
    VALID_BODY.replace("1743454800", "9" * 30),
    VALID_BODY.replace('"n"', '"misfit"'),
    VALID_BODY + VALID_BODY,
    VALID_BODY + ",0]",
    "\ufeff" + VALID_BODY,
]


def corrupted_bodies(rng):
    body = VALID_BODY
    for _ in range(rng.choice([1, 1, 2, 3])):
        start = rng.randrange(len(body) + 1)
        end = start + rng.choice([0, 0, 1, 1, 2, 9, 40])
        body = body[:start] + rng.choice(["", *MUTATION_CHARS]) + body[end:]
    return body


def reference_parse(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return "error", None
    match parsed:
        case {"list": [{"dt": int(seconds), "components": dict(components)}, *_]}:
            is_valid_ts = (
                not isinstance(seconds, bool)
                and -62135596800 <= seconds <= 253402300799
            )
            return ("ok", len(components)) if is_valid_ts else ("error", None)
        case {"list": [_, *_]}:
            return "error", None
    return "no_data", None


def test_corrupted_body_outcomes_match_reference_parser(spark):
    rng = random.Random(6)
    bodies = sorted({*EXTREME_BODIES, *[corrupted_bodies(rng) for _ in range(20_000)]})
    payloads_df = table(
        spark, "payloads", [response(n, body) for n, body in enumerate(bodies)]
    )
    locations_df = table(spark, "locations", [location("north")])
    parsed_df = payloads.parse_responses(payloads_df, locations_df)
    outcomes_df = parsed_df.selectExpr(
        "fetch_seq", "outcome", "array_size(components) as keys"
    )
    actual = collect_by_key(outcomes_df, "fetch_seq", "outcome", "keys")
    mismatches = {
        body: actual[n]
        for n, body in enumerate(bodies)
        if actual[n] != reference_parse(body)
    }
    assert not mismatches
    for (record,) in bag(
        payloads.build_audit_records(parsed_df, locations_df), "audit_record"
    ):
        assert {"index", "aqi"} <= json.loads(record).keys()
