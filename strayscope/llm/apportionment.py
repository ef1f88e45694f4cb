"""Apportionment of a total among parties: capped proportional targets and integer Sainte-Lague seat allocation.

Both operate on a summary DataFrame with one row per ``party`` and use only built-in SQL functions.
"""

from pyspark.sql import DataFrame

from strayscope.functions.expressions import aggregate, with_columns
from strayscope.operators.lookup import repartition_by_key


def allocate_capped_targets(parties_df: DataFrame, total_expr: str) -> DataFrame:
    """Add ``target``: each party's share of the SQL ``total_expr``, proportional to ``weight`` and limited to ``cap``.

    Any excess over a cap is redistributed among the remaining parties (water-filling). Parties are
    sorted in the order they reach their caps. Each yields the allocation per unit weight assuming all
    earlier parties are capped, and the maximum is the true level. A party without a positive weight gets 0.
    """
    order_by = "ORDER BY try_divide(cap, weight), party"
    capped_total = f"coalesce(sum(IF(weight > 0, cap, 0)) OVER ({order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = f"sum(weight) OVER ({order_by} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    weighted_df = with_columns(
        parties_df, {"weight": "greatest(double(weight), 0)", "_total": total_expr}
    )
    levels_df = with_columns(
        weighted_df,
        {"_level": f"try_divide(_total - {capped_total}, {remaining_weight})"},
    )
    target_expr = "IF(weight > 0, least(double(cap), weight * max(_level) OVER ()), 0)"
    return with_columns(levels_df, {"target": target_expr}).drop("_total", "_level")


def apportion_by_shard(parties_df: DataFrame, seats_per_shard: int) -> DataFrame:
    """Allocate ``sum(votes)`` seats and split them, in allocation order, into shards of ``seats_per_shard``.

    Seat ``k`` of a party has the quotient ``votes / (2k - 1)``. Seats go to the highest quotients, with
    ties broken by ascending ``party``. No party exceeds its ``max_seats``. The result has one row per
    ``shard`` and ``party`` with at least one seat, containing the ``quota`` and the party's ``seats_before``.

    This avoids enumerating every seat. Rounding puts a party within half a seat of its share, so all
    but a few seats per party are guaranteed, and only those few are ranked for each shard.
    """
    totals_df = with_columns(
        parties_df.where("votes > 0").select("party", "votes", "max_seats"),
        {
            "share": "votes / sum(votes) OVER ()",
            "slack": "count(*) OVER () / 2",
            "n_seats": "sum(votes) OVER ()",
        },
    )
    shards_df = with_columns(
        totals_df,
        {"shard": f"explode(sequence(0L, bigint(n_seats / {seats_per_shard})))"},
    )
    cumulative_df = with_columns(
        repartition_by_key(shards_df, ["shard"]),
        {"house": f"least((shard + 1) * {seats_per_shard}, bigint(round(n_seats)))"},
    )
    bounds_df = with_columns(
        cumulative_df,
        {
            "sure": "greatest(floor((house - slack) * share - 0.5), 0)",
            "possible": "least(floor((house + slack) * share + 1.5), max_seats)",
        },
    )
    open_seats_df = with_columns(
        bounds_df, {"n_open": "house - sum(sure) OVER (PARTITION BY shard)"}
    )
    candidates_df = with_columns(
        open_seats_df, {"seat": "explode(sequence(sure + 1, possible))"}
    )
    rank_expr = "row_number() OVER (PARTITION BY shard ORDER BY votes / (2 * seat - 1) DESC, party)"
    ranked_df = with_columns(candidates_df, {"won": f"{rank_expr} <= n_open"})
    seats_df = aggregate(
        ranked_df, ["shard", "party"], {"seats": "min(sure) + count_if(won)"}
    )
    lagged_df = with_columns(
        seats_df,
        {"seats_before": "lag(seats, 1, 0) OVER (PARTITION BY party ORDER BY shard)"},
    )
    return lagged_df.selectExpr(
        "shard", "party", "seats - seats_before AS quota", "seats_before"
    ).where("quota > 0")
