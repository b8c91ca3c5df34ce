"""Record linkage: find accounts that belong to the same person despite spelling differences.

Candidate pairs come from multi-pass sorted neighbourhood blocking. Each sort key places one kind of
variant next to its original, and accounts are compared only with their neighbours. The number of
pairs is therefore linear in the number of accounts, however many share a name. Match weights are
learned from the pairs themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import stable_max_by
from footfall.functions.emails import normalize_email, domain_of
from footfall.functions.names import is_prefix_match, is_within_one_edit, plain_spelling
from footfall.functions.text import null_if_empty
from footfall.models.match_weights import fit_match_weights
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup_join
from footfall.operators.neighbours import sorted_neighbourhood_pairs
from footfall.operators.pinning import with_pinned
from footfall.sources import VersionedTable
from footfall.sources.scratch import materialize

LINKS_TABLE = "account_links"
PERSONS_TABLE = "account_persons"

# Agreement levels of each comparison, weakest first, with their initial m probabilities.
_NAME_LEVELS = {"other": 0.05, "short_form": 0.05, "slip": 0.15, "same": 0.75}
COMPARISONS = {
    "first": _NAME_LEVELS,
    "last": _NAME_LEVELS,
    "handle": {
        "other": 0.3,
        "alias": 0.1,
        "number": 0.1,
        "variant": 0.25,
        "address": 0.25,
    },
    "domain": {"other": 0.5, "same": 0.5},
}

_RANDOM_BLOCKING_PASS = "chance"
_SORT_KEY_LENGTH = 64


def score_account_pairs(
    accounts: DataFrame, n_neighbours: int = 4, max_accounts_per_email: int = 10
) -> DataFrame:
    """Compute ``match_probability`` for each candidate pair, with ``account_id < other_id``.

    The columns named in ``COMPARISONS`` hold the pair's agreement levels, or null where a value is
    missing. A handle is a username or the local part of an email address. An address shared by more
    than ``max_accounts_per_email`` accounts is considered a placeholder and treated as missing. In
    each blocking pass, an account is compared with the ``n_neighbours`` accounts before it.
    """
    profiles = _build_profiles(accounts, max_accounts_per_email)
    profiles_by_id = profiles.select("account_id", F.struct("*"))
    pairs = (
        _generate_candidate_pairs(profiles, n_neighbours)
        .join(profiles_by_id.toDF("account_id", "a"), "account_id")
        .join(profiles_by_id.toDF("other_id", "b"), "other_id")
    )
    comparison_vectors = materialize(_compare_pairs(pairs))
    initial_m = {name: list(levels.values()) for name, levels in COMPARISONS.items()}
    weights = fit_match_weights(comparison_vectors, profiles.count(), initial_m)
    return comparison_vectors.filter("NOT is_random").select(
        "account_id",
        "other_id",
        F.round(weights.probability(), 6).alias("match_probability"),
        *[
            F.get(F.lit(list(levels)), F.col(n)["level"]).alias(n)
            for n, levels in COMPARISONS.items()
        ],
    )


def link_accounts(
    accounts: DataFrame, output_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Write the likely matches to ``account_links``, then write and return ``account_persons``.

    The result has one row per account. ``person_id`` is the smallest account ID in its connected
    component, and ``n_accounts`` is the component's size. ``closest_id`` and ``match_probability``
    describe its best candidate, linked or not; both are null for an account with no candidates.
    """
    scored_pairs = score_account_pairs(accounts)
    links_table = VersionedTable(accounts.sparkSession, f"{output_dir}/{LINKS_TABLE}")
    links_table.replace(
        scored_pairs.filter(F.col("match_probability") >= min_probability)
    )

    edges = links_table.read().selectExpr("account_id AS src", "other_id AS dst")
    components = materialize(
        connected_components(edges).toDF("account_id", "component")
    )
    component_stats = components.groupBy("component").agg(
        F.min("account_id").alias("person_id"), F.count("*").alias("n_accounts")
    )
    symmetrize_expr = "stack(2, account_id, other_id, other_id, account_id) AS (account_id, closest_id)"
    best = stable_max_by("match_probability", "closest_id", "match_probability").alias(
        "best"
    )
    best_matches = (
        scored_pairs.selectExpr(symmetrize_expr, "match_probability")
        .groupBy("account_id")
        .agg(best)
    )

    persons_table = VersionedTable(
        accounts.sparkSession, f"{output_dir}/{PERSONS_TABLE}"
    )
    persons_table.replace(
        accounts.select("account_id")
        .join(
            lookup_join(components, component_stats, "component"), "account_id", "left"
        )
        .join(best_matches, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("person_id", "account_id").alias("person_id"),
            F.coalesce("n_accounts", F.lit(1)).alias("n_accounts"),
            "best.closest_id",
            "best.match_probability",
        )
    )
    return persons_table.read()


def _build_profiles(accounts: DataFrame, max_accounts_per_email: int) -> DataFrame:
    """Build each account's normalized names, email domain, email address and two handles.

    The names and the domain are structs of the ``value`` and its ``rarity`` in bits.
    """
    email = normalize_email(F.col("email"))
    normalized = with_pinned(
        accounts.select("account_id", "username", "first_name", "last_name", "email"),
        first=plain_spelling(F.col("first_name")),
        last=plain_spelling(F.col("last_name")),
        user=plain_spelling(F.col("username")),
        mailbox=plain_spelling(F.regexp_extract(email, r"\A[^@+]*+", 0)),
        domain=domain_of(email),
    )
    normalized = normalized.withColumn(
        "address", F.concat("mailbox", F.lit("@"), "domain")
    )
    profiles = normalized = materialize(
        normalized.drop("username", "first_name", "last_name", "email")
    )
    for name in ("first", "last", "domain", "address"):
        counts = (
            normalized.dropna(subset=name)
            .groupBy(name)
            .agg(F.count("*").alias(f"n_{name}"))
        )
        profiles = lookup_join(profiles, counts, name)

    n_accounts = normalized.count()
    is_personal_email = F.zeroifnull("n_address") <= max_accounts_per_email

    def with_rarity(name: str) -> Column:
        rarity = F.round(F.log2(n_accounts / F.col(f"n_{name}"))).alias("rarity")
        return F.struct(F.col(name).alias("value"), rarity).alias(name)

    address = F.when(is_personal_email, F.col("address")).alias("address")
    handles = F.array(
        _parse_handle(F.col("user")),
        _parse_handle(F.when(is_personal_email, F.col("mailbox"))),
    )
    rarity_cols = map(with_rarity, ["first", "last", "domain"])
    return materialize(
        profiles.select("account_id", *rarity_cols, address, handles.alias("handles"))
    )


def _parse_handle(text: Column) -> Column:
    """Parse a handle into a struct of ``text``, ``letters``, ``number`` and ``alias``.

    ``alias`` is null if the letters contain the owner's name, since that is no additional evidence.
    """
    letters = F.regexp_replace(text, r"\p{Nd}+", "")
    has_name = F.contains(letters, F.col("first")) | F.contains(letters, F.col("last"))
    return F.struct(
        text.alias("text"),
        letters.alias("letters"),
        null_if_empty(F.regexp_replace(text, r"\p{L}+", "")).alias("number"),
        F.when(~has_name, null_if_empty(letters)).alias("alias"),
    )


def _generate_candidate_pairs(profiles: DataFrame, n_neighbours: int) -> DataFrame:
    """Pair sorted neighbours by handle and by name, forward and reversed, and add random pairs."""
    first = F.col("first.value")
    last = F.col("last.value")
    space = F.lit(" ")
    username, local_part = (F.col("handles")[i]["text"] for i in range(2))
    name_orders = [(first, last), (last, first)]
    sort_keys = {
        "handle": [username, F.coalesce("address", local_part)],
        "handle backwards": [F.reverse(username), F.reverse(local_part)],
        "name": [
            F.concat(a, space, F.concat_ws(" ", b, username)) for a, b in name_orders
        ],
        "name backwards": [F.concat(a, space, F.reverse(b)) for a, b in name_orders],
        _RANDOM_BLOCKING_PASS: [F.hex(F.xxhash64("account_id"))],
    }
    key_structs = [
        F.struct(
            F.lit(pass_name).alias("order"),
            F.left(key, F.lit(_SORT_KEY_LENGTH)).alias("key"),
        )
        for pass_name, keys in sort_keys.items()
        for key in keys
    ]
    blocking_keys = profiles.select(
        "account_id", F.inline(F.array(*key_structs))
    ).dropna()
    return (
        sorted_neighbourhood_pairs(
            blocking_keys, ["order"], ["key", "account_id"], "account_id", n_neighbours
        )
        .filter("account_id <> other")
        .select(
            F.least("account_id", "other").alias("account_id"),
            F.greatest("account_id", "other").alias("other_id"),
            (F.col("order") == _RANDOM_BLOCKING_PASS).alias("is_random"),
        )
        .distinct()
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")

    def fields_match(a_field: str, b_field: str) -> Column:
        return (a[a_field]["value"] == b[b_field]["value"]).eqNullSafe(True)

    is_aligned = fields_match("first", "first") | fields_match("last", "last")
    is_swapped = ~is_aligned & (
        fields_match("first", "last") | fields_match("last", "first")
    )
    same_address = a["address"] == b["address"]
    handle_levels = [
        _handle_agreement_level(a["handles"][i], b["handles"][j])
        for i in (0, 1)
        for j in (0, 1)
    ]
    handle_level = F.when(same_address, 4).otherwise(F.greatest(*handle_levels))
    # An address match implies a domain match, so skip the domain to avoid double counting.
    domain_level = F.when(
        ~same_address, (a["domain"]["value"] == b["domain"]["value"]).cast("int")
    )
    return with_pinned(
        pairs,
        b_first=F.when(is_swapped, b["last"]).otherwise(b["first"]),
        b_last=F.when(is_swapped, b["first"]).otherwise(b["last"]),
    ).select(
        "account_id",
        "other_id",
        "is_random",
        _compare_names(a["first"], F.col("b_first")).alias("first"),
        _compare_names(a["last"], F.col("b_last")).alias("last"),
        _outcome(handle_level, F.lit(None).cast("double")).alias("handle"),
        _outcome(domain_level, F.when(domain_level == 1, a["domain"]["rarity"])).alias(
            "domain"
        ),
    )


def _compare_names(left: Column, right: Column) -> Column:
    a, b = left["value"], right["value"]
    level = (
        F.when(a == b, 3)
        .when(is_within_one_edit(a, b), 2)
        .otherwise(is_prefix_match(a, b).cast("int"))
    )
    return _outcome(level, F.when(a == b, left["rarity"]))


def _handle_agreement_level(a: Column, b: Column) -> Column:
    same_number = a["number"] == b["number"]
    same_alias = a["alias"] == b["alias"]
    similar_letters = is_within_one_edit(a["letters"], b["letters"]) | is_prefix_match(
        a["letters"], b["letters"]
    )
    both_have_number = a["number"].isNotNull() & b["number"].isNotNull()
    is_prefix_variant = is_prefix_match(a["text"], b["text"]) & (
        both_have_number | same_alias
    )
    return (
        F.when(is_prefix_variant | (same_number & similar_letters), 3)
        .when(same_number, 2)
        .when(same_alias, 1)
        .when(a["text"].isNotNull() & b["text"].isNotNull(), 0)
    )


def _outcome(level: Column, rarity: Column) -> Column:
    return F.struct(level.alias("level"), rarity.alias("rarity"))
