"""Per-player event lists and the order of players by those lists.

A list is a player's rows as (time, row id, code), in that order.  For ``player_sequences`` the list
is the output; it is put together from runs of ten seconds, each sorted by itself, so no task sorts
a very active player's whole day.

``order_by_sequence`` never builds the lists.  Players are ordered by their first event,
which settles every player whose first event no other player shares.  Players that tie
are refined by prefix doubling over their events: each event gets its index in its
player's list and the dense rank of its value; in round ``k`` an event's rank becomes the
dense rank of the pair (its rank, the rank of the event ``2^(k-1)`` places later, or 0 past
the end).  After ``ceil(log2(longest list))`` rounds the rank of a player's first event
orders whole lists.  Every step is a join or sort on the player with the event's index or a salt,
so a very long list is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.calendar import epoch_ms
from playlens.operators.ordering import with_place, with_position
from playlens.session import stored

#: Length of the runs that a player's list is put together from.
RUN_MS = 10_000
#: Parts into which each player's events are split when players are looked up.
SALTS = 32
_PLAYER = ["_pn", "_pv"]
_VALUE = ["_t", "_id", "_cnn", "_cv"]


def player_sequences(rows: DataFrame, player_col: str = "player_uid", run_ms: int = RUN_MS) -> DataFrame:
    """Per player (NULL as one), its row count and its codes in time order, then row id; NULL codes kept."""
    event = F.struct("time_ms", "log_id", "logtype")
    runs = (rows.groupBy(player_col, F.floor(epoch_ms(rows, "time_ms") / run_ms).alias("_run"))
            .agg(F.sort_array(F.collect_list(event)).alias("_events"))
            .select(player_col, F.struct("_run", F.transform("_events", lambda e: e["logtype"]).alias("codes")).alias("_run")))
    return (runs.groupBy(player_col).agg(F.sort_array(F.collect_list("_run")).alias("_runs"))
            .select(player_col, F.flatten(F.transform("_runs", lambda r: r["codes"])).alias("codes"))
            .select(player_col, F.size("codes").cast("bigint").alias("n_events"), "codes"))


def _events(rows: DataFrame, player_col: str, time_col: str, id_col: str, code_col: str) -> DataFrame:
    """Flat, NULL-free keys: the player as (is set, value); the event as (time, id, code set, code)."""
    p, c = F.col(player_col), F.col(code_col)
    return rows.select(p.isNotNull().alias("_pn"), F.coalesce(p, F.lit(0)).cast("bigint").alias("_pv"),
                       F.col(time_col).alias("_t"), F.col(id_col).alias("_id"),
                       c.isNotNull().alias("_cnn"), F.coalesce(c, F.lit(0)).cast("bigint").alias("_cv"))


def _dense_rank(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """``df`` with the dense rank (from 1) of its ``cols`` values, computed with a distributed sort."""
    values = df.select(*cols).distinct()
    ranked = with_position(stored(values, "values"), cols, name)
    # Stored, as each round starts from the one before.
    return stored(df.join(ranked, on=cols), "ranks")


def _refine(events: DataFrame, max_len: int) -> DataFrame:
    """Per player of ``events``, a rank that orders the players' whole lists."""
    current = with_place(events, _PLAYER, _VALUE, "_i")
    current = _dense_rank(current, _VALUE, "_r").select(*_PLAYER, "_i", "_r")
    h = 1
    for _ in range(math.ceil(math.log2(max_len)) if max_len > 1 else 0):
        later = current.select(*_PLAYER, (F.col("_i") - h).alias("_i"), F.col("_r").alias("_r2"))
        paired = (current.join(later, on=_PLAYER + ["_i"], how="left")
                  .select(*_PLAYER, "_i", F.col("_r").alias("_a"), F.coalesce("_r2", F.lit(0)).alias("_b")))
        current = _dense_rank(paired, ["_a", "_b"], "_r").select(*_PLAYER, "_i", "_r")
        h *= 2
    return current.where(F.col("_i") == 0).select(*_PLAYER, F.col("_r").alias("_refined"))


def order_by_sequence(rows: DataFrame, player_col: str = "player_uid", time_col: str = "time_ms",
                      id_col: str = "log_id", code_col: str = "logtype") -> DataFrame:
    """Players ordered by their event lists element by element, then by id, NULL first.

    Elements compare by time, then row id, then code with NULL first; a list comes before
    its extensions.
    """
    events = _events(rows, player_col, time_col, id_col, code_col)
    first = events.groupBy(*_PLAYER).agg(F.min(F.struct(*_VALUE)).alias("_first"),
                                         F.count(F.lit(1)).alias("_n"))
    shared = first.groupBy("_first").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    tied = first.join(shared.select("_first"), on="_first", how="left_semi")
    # The longest tied list fixes the number of doubling rounds; it is one number.
    longest = tied.agg(F.max("_n")).collect()[0][0]
    if longest is None:
        keyed = first.withColumn("_refined", F.lit(0).cast("bigint"))
    else:
        salted = tied.select(*_PLAYER, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
        wanted = events.withColumn("_salt", F.pmod(F.xxhash64(*_VALUE), F.lit(SALTS)).cast("int")).join(salted, [*_PLAYER, "_salt"], "left_semi")
        refined = _refine(stored(wanted.drop("_salt"), "tied-events"), int(longest))
        keyed = (first.join(refined, on=_PLAYER, how="left")
                 .withColumn("_refined", F.coalesce("_refined", F.lit(0)).cast("bigint")))
    ordered = with_position(stored(keyed.select("_first.*", "_refined", *_PLAYER), "players-to-order"), [*_VALUE, "_refined", *_PLAYER])
    player = F.when(F.col("_pn"), F.col("_pv"))
    return ordered.select("position", player.alias(player_col))
