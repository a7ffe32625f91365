"""Tests that batch sign-up processing produces the same outcomes as sequential processing."""

import random
import unicodedata

import pytest

from hazeline.operators.claims import MAX_CLAIMS_PER_TASK, resolve_claims
from hazeline.plans.accounts import duplicate_account_groups, register_users
from hazeline.sources.store import open_tables
from tests.awkward import generate_edge_case_tables
from tests.builders import query_duckdb, bag, collect_by_key, create_df, request, user


def fold_case_and_accents(text):
    decomposed = unicodedata.normalize("NFD", text.casefold())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def process_signups_sequentially(data_dir):
    users = query_duckdb(data_dir, "FROM app_users").to_pylist()
    names, emails = (
        {fold_case_and_accents(row[column]) for row in users}
        for column in ("user_name", "email")
    )
    query = (
        "SELECT DISTINCT * FROM api_requests WHERE route = 'signup' ORDER BY request_id"
    )
    for row in query_duckdb(data_dir, query).to_pylist():
        name, email = row["user_name"], row["email"]
        if name is None or email is None or max(len(name), len(email)) > 100:
            outcome = "invalid"
        elif fold_case_and_accents(name) in names:
            outcome = "name_taken"
        elif fold_case_and_accents(email) in emails:
            outcome = "email_taken"
        else:
            outcome = "accepted"
            names.add(fold_case_and_accents(name))
            emails.add(fold_case_and_accents(email))
        account = (name, 60) if outcome == "accepted" else (None, None)
        yield row["request_id"], (name, email, outcome, *account)


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_signups_match_reference_and_are_idempotent(
    spark, exports, sample_data, store_dir, source
):
    data_dir = (
        str(sample_data / "sf0.1")
        if source == "sample"
        else exports(**generate_edge_case_tables(1))
    )
    expected = dict(process_signups_sequentially(data_dir))
    existing_ids = bag(open_tables(spark, data_dir)["app_users"], "user_id")
    for _ in range(2):
        outcomes_df = register_users(spark, data_dir, store_dir)
        columns = "user_name", "email", "outcome", "full_name", "update_rate"
        assert collect_by_key(outcomes_df, "request_id", *columns) == expected
        store = open_tables(spark, store_dir)
        user_ids = bag(store["app_users"], "user_id")
        assert user_ids == existing_ids + bag(
            outcomes_df.where("outcome = 'accepted'"), "user_id"
        )
        assert set(user_ids.values()) == {1}
        rejected = bag(outcomes_df.where("user_id is null"), "request_id", "outcome")
        assert bag(store["rejected_signups"], "request_id", "outcome") == rejected


def test_late_arriving_signup_cannot_claim_registered_name(spark, exports, store_dir):
    requests = [request(5, "signup", user_name="zed", email="first")]
    register_users(spark, exports(api_requests=requests), store_dir)
    requests.append(request(4, "signup", user_name="Zed", email="second"))
    outcomes_df = register_users(spark, exports(api_requests=requests), store_dir)
    assert collect_by_key(outcomes_df, "request_id", "outcome") == {
        5: "accepted",
        4: "name_taken",
    }
    assert bag(open_tables(spark, store_dir)["app_users"], "user_name") == {("zed",): 1}


def test_transitive_duplicate_accounts_form_one_group(spark, exports):
    chain = [
        user(f"u{n * 37 % 3001:04}", f"name{n // 2}", f"{(n + 1) // 2}")
        for n in range(3001)
    ]
    groups_df = duplicate_account_groups(
        spark, exports(app_users=[*chain, user("alone")])
    )
    assert bag(groups_df, "group_id", "group_size") == {
        ("u0000", 3001): 3001,
        ("alone", 1): 1,
    }


def test_rejected_signups_in_conflict_chain_reserve_no_name_or_email(spark, exports):
    chain = [
        request(n, "signup", user_name=f"name{n // 2}", email=f"mail{(n + 1) // 2}")
        for n in range(3001)
    ]
    outcomes = collect_by_key(
        register_users(spark, exports(api_requests=chain)), "request_id", "outcome"
    )
    assert outcomes == {n: "name_taken" if n % 2 else "accepted" for n in range(3001)}


@pytest.mark.parametrize("per_task", [25, MAX_CLAIMS_PER_TASK])
def test_claim_resolution_is_independent_of_per_task_limit(spark, per_task):
    rng = random.Random(5)
    keys = [(n // 2, (n + 1) // 2) for n in range(70)]
    keys += [(rng.randrange(100, 220), rng.randrange(100, 220)) for _ in range(200)]
    keys += [(34, rng.randrange(20, 400)) for _ in range(130)]
    claims = [(seq - 9, left, right) for seq, (left, right) in enumerate(keys)]
    expected = []
    for claim in claims:
        if all(
            claim[1] != granted[1] and claim[2] != granted[2] for granted in expected
        ):
            expected.append(claim)
    granted_df = resolve_claims(
        create_df(spark, "turn bigint, one int, other int", claims), per_task
    )
    assert sorted(bag(granted_df).elements()) == [claim[:1] for claim in expected]
