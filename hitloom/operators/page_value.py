"""Compute each page's probability of leading to a conversion, based on observed page transitions.

Hits are first aggregated into a transition graph, an absorbing Markov chain with ``chance = gain + Q chance``.
Multiplying by Q takes one join and one aggregation. Fixed-point iteration would need as many steps as the longest
path, and crawlers produce very long paths, so two techniques speed up convergence:

- Pointer jumping contracts chains of single-successor pages, doubling the distance covered in each iteration.
- The residual is propagated for several steps, and the solution is updated by the linear combination that minimizes
  the residual (restarted GMRES; Saad and Schultz, 1986). Only the inner products are collected to the driver.

The expected path ``length`` is solved for as well, because the error is bounded by the residual times that length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from hitloom.functions.aggregates import any_transaction, last_in_session, total
from hitloom.ml.arrays import as_matrix, sum_batches
from hitloom.operators.journeys import count_transitions, filter_page_views
from hitloom.operators.reshape import union_by_name
from hitloom.sources.scratch import materialize

STEPS_PER_CYCLE = 12
# To limit join skew, a hub page's inbound links are salted into buckets of about this size.
LINKS_PER_PART = 100_000
_UNKNOWNS = {"chance": "gain", "length": "1D"}


def _count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``page`` to ``next_page``. Session exits have a null next page and a conversion count."""
    transitions = count_transitions(filter_page_views(events), "page_path").toDF(
        "page", "next_page", "moves"
    )
    session_exits = (
        events.withColumn("page", when(col("event_type") == "PAGE", col("page_path")))
        .groupBy("session_id")
        .agg(
            last_in_session("page").alias("page"), any_transaction().alias("converted")
        )
        .filter(isnotnull("page"))
        .groupBy("page")
        .agg(count("*").alias("moves"), count_if("converted").alias("converts"))
    )
    return union_by_name([transitions, session_exits])


def _compute_page_stats(transitions: DataFrame) -> DataFrame:
    """Compute ``views``, ``traffic`` and ``gain`` per page, plus the successor (``exit``) if there is exactly one.

    Reloads do not affect the conversion probability, so they count as views but not as traffic.
    """
    outbound_filter = "FILTER (WHERE next_page != page)"
    counts = transitions.groupBy("page").agg(
        F.sum("moves").alias("views"),
        expr("sum(moves) FILTER (WHERE NOT next_page <=> page) AS traffic"),
        total("converts").alias("converts"),
        expr(
            f"if(count(*) {outbound_filter} = 1, max(next_page) {outbound_filter}, NULL) AS exit"
        ),
        expr(f"sum(moves) {outbound_filter} AS onward"),
    )
    return counts.selectExpr(
        "page",
        "views",
        "traffic",
        "converts / traffic gain",
        "exit",
        "onward / traffic share",
    )


def _contract_chains(links: DataFrame, chains: DataFrame) -> DataFrame:
    """Redirect each link (``page``, ``next_page``, ``share``, ``gain``) that enters a chain to that chain's end."""
    shortcuts = chains.selectExpr(
        "page AS next_page", "struct(next_page, share, gain) AS via"
    )
    return links.join(shortcuts, "next_page", "left").selectExpr(
        "page",
        "nvl(via.next_page, next_page) AS next_page",
        "share * nvl(via.share, 1) AS share",
        "gain + share * nvl(via.gain, 0) AS gain",
        "via IS NOT NULL AS jumped",
    )


def _build_contracted_links(transitions: DataFrame, pages: DataFrame) -> DataFrame:
    chains = pages.filter("exit IS NOT NULL").selectExpr(
        "page", "exit AS next_page", "share", "gain"
    )
    # Allow enough doublings for the longest possible chain. The bound is needed because cycles have no end.
    for _ in range(chains.count().bit_length()):
        chains = materialize(_contract_chains(chains, chains), "corridors")
        if chains.filter("jumped").isEmpty():
            break
    links = transitions.filter("next_page != page").join(
        pages.select("page", "traffic"), "page"
    )
    return materialize(
        _contract_chains(
            links.selectExpr("*", "moves / traffic AS share", "0D AS gain"), chains
        ),
        "page-links",
    )


def _build_linear_system(
    transitions: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the salted links, and one row per page with its ``facts`` and its unknowns initialized to 0.

    Each page also gets a self-link with a null share, which preserves its row through each step's join.
    """
    links = _build_contracted_links(transitions, pages)
    inbound_links = links.selectExpr("next_page AS page", "1 AS arrivals")
    page_stats = (
        union_by_name([pages, links.select("page", "gain"), inbound_links])
        .groupBy("page")
        .agg(
            struct(
                *(F.sum(name).alias(name) for name in ("views", "traffic", "gain")),
                (floor(count("arrivals") / LINKS_PER_PART) + 1).alias("parts"),
            ).alias("facts")
        )
    )
    page_stats = materialize(page_stats, "page-facts")
    salted_links = links.join(
        page_stats.selectExpr("page AS next_page", "facts.parts"), "next_page"
    ).selectExpr("page", "next_page", "pmod(xxhash64(page), parts) AS part", "share")
    self_links = page_stats.selectExpr("page", "page AS next_page", "0L AS part")
    state = page_stats.withColumns(dict.fromkeys(_UNKNOWNS, lit([0.0])))
    return materialize(union_by_name([salted_links, self_links]), "parted-links"), state


def _extend_krylov_basis(
    links: DataFrame, state: DataFrame, is_first: bool
) -> DataFrame:
    """Append the next entry to each unknown's array [value, residual, Q residual, QQ residual, ...]."""
    replicated = state.selectExpr(
        "* EXCEPT (page)",
        "page AS next_page",
        "explode(sequence(0L, facts.parts - 1)) part",
    )
    weighted_sums = (
        links.join(replicated, ["next_page", "part"])
        .groupBy("page")
        .agg(
            expr(
                f"first(struct(facts, {', '.join(_UNKNOWNS)})) FILTER (WHERE share IS NULL) AS own"
            ),
            *(
                expr(f"nvl(sum(share * element_at({name}, -1)), 0) AS {name}")
                for name in _UNKNOWNS
            ),
        )
    )
    entries = {
        name: f"{name} + {rhs} - own.{name}[0]" if is_first else name
        for name, rhs in _UNKNOWNS.items()
    }
    return weighted_sums.withColumn("gain", col("own.facts.gain")).selectExpr(
        "page",
        "own.facts",
        *(
            f"array_append(own.{name}, {entry}) AS {name}"
            for name, entry in entries.items()
        ),
    )


def _inner_products(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the flattened, traffic-weighted Gram matrix of each unknown's residual and its per-step reductions."""
    gram_matrices = []
    for name in _UNKNOWNS:
        basis = as_matrix(batch[name], len(batch[name][0]))[:, 1:]
        columns = np.column_stack([basis[:, 0], -np.diff(basis)])
        gram_matrices.append(columns.T * batch["traffic"].to_numpy() @ columns)
    return np.ravel(gram_matrices)


def _extrapolate_value(name: str, gram: np.ndarray) -> Column:
    """Apply the least-squares update to an unknown and return the result as a single-element array."""
    scale = np.sqrt(gram.diagonal()[1:] + 1e-24 * gram[0, 0] + np.finfo(float).tiny)
    normalised = gram[1:, 1:] / np.outer(scale, scale)
    weights = np.linalg.lstsq(normalised, gram[1:, 0] / scale, rcond=1e-14)[0] / scale
    update_expr = " + ".join(
        f"{weight!r}D * {name}[{step}]"
        for step, weight in enumerate(weights.tolist(), 1)
    )
    return expr(f"array({name}[0] + ({update_expr}))")


def _error_bound(state: DataFrame) -> float:
    residual, length, length_residual = state.selectExpr(
        "max(abs(chance[1]))", "max(length[0])", "max(abs(length[1]))"
    ).first()
    return residual * length / (1 - length_residual) if length_residual < 1 else np.inf


def page_conversion_probability(
    events: DataFrame, tolerance: float = 1e-6, max_cycles: int = 200
) -> DataFrame:
    """Return ``views`` and ``conversion_chance`` for each viewed page, with the error bounded by ``tolerance``.

    Raises ``RuntimeError`` if the solver does not converge within ``max_cycles``.
    """
    transitions = materialize(_count_page_transitions(events), "page-moves")
    links, state = _build_linear_system(
        transitions, materialize(_compute_page_stats(transitions), "pages")
    )
    for _ in range(max_cycles):
        state = materialize(
            _extend_krylov_basis(links, state, is_first=True), "page-residuals"
        )
        if state.isEmpty() or _error_bound(state) <= tolerance:
            probability_expr = "least(greatest(chance[0], 0), 1) AS conversion_chance"
            return state.selectExpr(
                "page AS page_path", "facts.views", probability_expr
            )
        for _ in range(STEPS_PER_CYCLE):
            state = _extend_krylov_basis(links, state, is_first=False)
        state = materialize(state, "page-steps")
        inner_products = sum_batches(
            state.select("facts.traffic", *_UNKNOWNS), _inner_products
        )
        gram_matrices = inner_products.reshape(len(_UNKNOWNS), STEPS_PER_CYCLE + 1, -1)
        state = state.withColumns(
            {
                name: _extrapolate_value(name, gram)
                for name, gram in zip(_UNKNOWNS, gram_matrices)
            }
        )
    raise RuntimeError(
        f"Page chances did not settle to {tolerance} in {max_cycles} cycles"
    )
