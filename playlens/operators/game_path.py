"""Ordered paths with alternative codes, cancel codes and repeated games.

For each player the events are taken in time order (then row id, then code) and folded
through the state machine of ``playlens.functions.path_steps``.  The result is the
*final* depth, not the greatest one reached.  A player whose events are all unrelated to
the path keeps a row at depth 0; NULL codes are ignored; a NULL player is a group of its
own.

Two evaluation strategies give identical results:

* ``chunk_ms=None``: one aggregate per player that sorts the player's path events and
  folds them.  One exchange, but a player's whole period is one array.
* ``chunk_ms=N`` (default ten seconds): the events of each (player, time chunk) are folded
  from every possible start state, giving a transition vector of ``n * games + 1``
  entries; a second aggregate composes the vectors of a player in chunk order.  Memory per
  task is bounded by one chunk and by the number of chunks in the period, so a player
  holding a third of the log is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.calendar import epoch_ms
from playlens.functions.path_steps import (advance, array_text, code_roles, fold_events, game_depth,
                                             reach_vector)
from playlens.operators.quantiles import exact_quantile

# Reach vector layout: 10 slots per game, room for 5 games (50 flags).
SLOTS_PER_GAME = 10
GAME_SLOTS = 5
# A player writing tens of thousands of events a second still has a chunk of modest size,
# and a day has at most 8,640 chunks per player to compose.
DEFAULT_CHUNK_MS = 10_000
# Most codes that a path may have: its codes become a part of the query.
MAX_CODES = 1_000


class PathSpecError(ValueError):
    """A path definition that cannot be evaluated."""


@dataclass(frozen=True)
class PathSpec:
    """Step codes in step order, and cancel codes with the depths they roll back.

    ``cancels`` maps a code to ``(back_to, up_to)``: at a depth ``d`` with
    ``back_to < d <= up_to`` the open game returns to depth ``back_to``.
    """

    steps: tuple
    cancels: dict = field(default_factory=dict)
    max_games: int = 1
    slots_per_game: int = SLOTS_PER_GAME
    game_slots: int = GAME_SLOTS

    def __post_init__(self):
        self.validate()

    @property
    def n_steps(self) -> int:
        return len(self.steps)

    @property
    def n_states(self) -> int:
        return self.n_steps * self.max_games + 1

    def validate(self) -> None:
        if sum(map(len, self.steps)) + len(self.cancels) > MAX_CODES:
            raise PathSpecError(f"more than {MAX_CODES} codes")
        if not self.steps or any(len(codes) == 0 for codes in self.steps):
            raise PathSpecError("a path needs at least one step and a code for every step")
        seen = [c for codes in self.steps for c in codes] + list(self.cancels)
        if len(seen) != len(set(seen)):
            raise PathSpecError("an event code is used twice")
        for code, (back_to, up_to) in self.cancels.items():
            if not 0 <= back_to < up_to:
                raise PathSpecError(f"cancel code {code} must roll back below the depth it undoes")
        if self.n_steps > self.slots_per_game:
            raise PathSpecError("more steps than slots per game")
        if not 1 <= self.max_games <= self.game_slots:
            raise PathSpecError("max_games must be between 1 and the number of game slots")

    def with_games(self, max_games: int) -> "PathSpec":
        return PathSpec(self.steps, dict(self.cancels), max_games, self.slots_per_game, self.game_slots)

    def step_of(self) -> dict:
        return {code: s for s, codes in enumerate(self.steps) for code in codes}

    def back_to_of(self) -> dict:
        return {code: b for code, (b, _) in self.cancels.items()}

    def up_to_of(self) -> dict:
        return {code: u for code, (_, u) in self.cancels.items()}

    @classmethod
    def default(cls, max_games: int = 1) -> "PathSpec":
        """Lobby 1, then queue 2 or 3, then landing 4 or 5, then 8, then 9; quit 6 rolls
        depths 2 to 4 back to 1."""
        return cls(steps=((1,), (2, 3), (4, 5), (8,), (9,)), cancels={6: (1, 4)}, max_games=max_games)

    @classmethod
    def from_rows(cls, rows, max_games: int = 1) -> "PathSpec":
        """Build from ``(logtype, step, cancel_to)`` rows; a row with ``cancel_to`` is a cancel
        code whose ``step`` is the highest depth it undoes."""
        step_codes: dict[int, list[int]] = {}
        cancels = {}
        codes = []
        for code, step, cancel_to in rows:
            if code is None or step is None:
                raise PathSpecError("a path row needs a code and a step")
            codes.append(int(code))
            if cancel_to is None:
                step_codes.setdefault(int(step), []).append(int(code))
            else:
                cancels[int(code)] = (int(cancel_to), int(step))
        if len(codes) != len(set(codes)):
            raise PathSpecError("an event code is used twice")
        n = len(step_codes)
        if sorted(step_codes) != list(range(n)):
            raise PathSpecError("steps must be numbered 0, 1, ... without gaps")
        return cls(steps=tuple(tuple(sorted(step_codes[s])) for s in range(n)), cancels=cancels,
                   max_games=max_games)


def load_path_spec(specs: DataFrame, name: str, max_games: int = 1) -> PathSpec:
    """Read one path's definition from a ``funnel_specs`` table and validate it."""
    rows = (specs.where(F.col("funnel_id") == F.lit(name))
            .select("logtype", "step", "cancel_to").limit(MAX_CODES + 1).collect())
    if not rows:
        raise PathSpecError(f"no path named {name!r}")
    if len(rows) > MAX_CODES:
        raise PathSpecError(f"path {name!r} has more than {MAX_CODES} codes")
    return PathSpec.from_rows([tuple(r) for r in rows], max_games=max_games)


def step_lookup(rows: DataFrame, spec: PathSpec, id_col: str = "log_id",
                code_col: str = "logtype") -> DataFrame:
    """Each row's step, or for a cancel code the depths it rolls back; NULL when unrelated."""
    code = F.col(code_col)
    role = code_roles(spec.step_of(), spec.back_to_of(), spec.up_to_of(), code)
    return rows.select(F.col(id_col).alias("event_id"), code.alias("event_code"),
                       role["step"].alias("step"), role["back_to"].alias("back_to"),
                       role["up_to"].alias("up_to"))


def _gather(paths):
    """How a group's events are gathered.

    With two or more steps an exact copy of an event (same time, id and code) never changes
    the state, because the copy meets the state the original left behind.  A set then drops
    copies on the map side, so a much-repeated event cannot swell one group.  A one-step
    path counts a repeated event as another game, so it keeps every row.
    """
    return F.collect_set if min(p.n_steps for p in paths) >= 2 else F.collect_list


def _gathered_events(paths, time_col: str, id_col: str, code_col: str):
    """A group's events that matter to any of ``paths``, in time order."""
    codes = sorted({c for p in paths for c in [*p.step_of(), *p.cancels]})
    event = F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id"), F.col(code_col).alias("code"))
    return F.sort_array(_gather(paths)(F.when(F.col(code_col).isin(codes), event)))


def _roles(events, path: PathSpec):
    """The part that each event plays in ``path``, looked up once per event."""
    return F.transform(events, lambda e: code_roles(path.step_of(), path.back_to_of(), path.up_to_of(), e["code"]))


def fold_paths(rows: DataFrame, paths: dict, chunk_ms: int | None = DEFAULT_CHUNK_MS, keys=("player_uid",),
               counts: dict | None = None, time_col: str = "time_ms", id_col: str = "log_id",
               code_col: str = "logtype") -> DataFrame:
    """The final state of every key group of ``rows`` under each of ``paths``, in one pass.

    ``paths`` maps the name of a result column to its path.  ``counts`` maps further names to
    conditions; such a column tells how many rows of the group meet its condition.
    """
    keys, specs = list(keys), list(paths.values())
    counted = [F.count_if(condition).alias(name) for name, condition in (counts or {}).items()]
    gathered = _gathered_events(specs, time_col, id_col, code_col).alias("_events")
    if chunk_ms is None:
        folded = rows.groupBy(*keys).agg(gathered, *counted)
        states = [fold_events(_roles("_events", p), F.lit(0), p.n_steps, p.max_games).alias(name) for name, p in paths.items()]
        return folded.select(*keys, *states, *(counts or ()))
    chunk = F.floor(epoch_ms(rows, time_col) / F.lit(int(chunk_ms))).cast("bigint")
    per_chunk = rows.groupBy(*keys, chunk.alias("_chunk")).agg(gathered, *counted)
    per_chunk = per_chunk.withColumns({f"_roles{i}": _roles("_events", p) for i, p in enumerate(specs)})

    def transitions(i: int, path: PathSpec):
        """The state that the chunk leads to from every state."""
        return F.transform(F.sequence(F.lit(0), F.lit(path.n_states - 1)),
                           lambda start: fold_events(F.col(f"_roles{i}"), start, path.n_steps, path.max_games)).alias(f"t{i}")

    def composed(i: int):
        return F.aggregate(F.col("_chunks"), F.lit(0), lambda state, c: F.element_at(c[f"t{i}"], state + 1))

    # Chunks without path events are the identity; NULL drops them from the list while
    # the group itself (and so the player) remains.
    entry = F.when(F.size("_events") > 0, F.struct(F.col("_chunk").alias("c"), *[transitions(i, p) for i, p in enumerate(specs)]))
    players = per_chunk.select(*keys, entry.alias("_v"), *(counts or ())).groupBy(*keys).agg(
        F.sort_array(F.collect_list("_v")).alias("_chunks"), *[F.sum(name).alias(name) for name in counts or ()])
    return players.select(*keys, *[composed(i).alias(name) for i, name in enumerate(paths)], *(counts or ()))


def final_states(rows: DataFrame, spec: PathSpec, chunk_ms: int | None = DEFAULT_CHUNK_MS, keys=("player_uid",), **cols) -> DataFrame:
    """One row per key group of ``rows``: ``keys`` and the final ``state`` of the fold."""
    return fold_paths(rows, {"state": spec}, chunk_ms, keys, **cols)


def path_depths(rows: DataFrame, spec: PathSpec, chunk_ms: int | None = DEFAULT_CHUNK_MS,
                  player_col: str = "player_uid", **cols) -> DataFrame:
    """Final depth of each player's single game (``max_games`` is taken as 1)."""
    single = spec if spec.max_games == 1 else spec.with_games(1)
    states = final_states(rows, single, chunk_ms, keys=(player_col,), **cols)
    return states.select(player_col, F.col("state").cast("int").alias("depth"))


def game_depths(rows: DataFrame, spec: PathSpec, chunk_ms: int | None = DEFAULT_CHUNK_MS,
                player_col: str = "player_uid", **cols) -> DataFrame:
    """One row per player and game that the player started, games numbered from 0: finished
    games at full depth, then the open one."""
    states = final_states(rows, spec, chunk_ms, keys=(player_col,), **cols)
    started = F.ceil(F.col("state") / F.lit(spec.n_steps)).cast("int")
    games = states.where("state > 0").select(player_col, "state", F.explode(F.sequence(F.lit(0), started - 1)).alias("game"))
    return games.select(player_col, "game", game_depth(F.col("state"), F.col("game"), spec.n_steps).cast("int").alias("depth"))


def reach_of(state, spec: PathSpec):
    """The reach flags of a final state."""
    return reach_vector(state, spec.n_steps, spec.slots_per_game, spec.game_slots)


def reach_vectors(rows: DataFrame, spec: PathSpec, chunk_ms: int | None = DEFAULT_CHUNK_MS,
                  keys=("player_uid",), **cols) -> DataFrame:
    """Per key group, the 0/1 reach flags at slot ``game * slots_per_game + step``."""
    states = final_states(rows, spec, chunk_ms, keys=keys, **cols)
    return states.select(*keys, reach_of(F.col("state"), spec).alias("reach"))


def merge_reach_vectors(vectors: DataFrame, key: str = "player_uid", size: int | None = None) -> DataFrame:
    """Slot-by-slot sums of the vectors of each key; one aggregate, combined map-side."""
    size = size or SLOTS_PER_GAME * GAME_SLOTS
    sums = [F.coalesce(F.sum(F.col("reach")[i]), F.lit(0)).cast("bigint") for i in range(size)]
    return vectors.groupBy(key).agg(F.array(*sums).alias("reach"))


def step_totals(depths: DataFrame, spec: PathSpec) -> DataFrame:
    """Players reaching each step: the number with a final depth above it."""
    return step_totals_by(depths, spec, [])


def step_totals_by(depths: DataFrame, spec: PathSpec, by: list[str]) -> DataFrame:
    """Players reaching each step within each group of ``by``; one aggregate, then unpivot."""
    counts = [F.coalesce(F.sum((F.col("depth") > s).cast("bigint")), F.lit(0)).alias(f"s{s}")
              for s in range(spec.n_steps)]
    grouped = depths.groupBy(*by).agg(*counts)
    pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("step"), F.col(f"s{s}").alias("n_players"))
                                for s in range(spec.n_steps)]))
    return grouped.select(*by, pairs.alias("p")).select(
        *by, F.col("p.step").cast("int").alias("step"), F.col("p.n_players").cast("bigint").alias("n_players"))


def depth_distribution(depths: DataFrame) -> DataFrame:
    """Players per final depth."""
    return depths.groupBy("depth").agg(F.count(F.lit(1)).alias("n_players"))


def conversion(totals: DataFrame) -> DataFrame:
    """Step totals with the share kept from the previous step and from the entry step.

    ``totals`` has one row per step, at most ``slots_per_game`` rows, so the ordered window
    over it is bounded.
    """
    order = Window.orderBy("step")
    previous = F.lag("n_players").over(order)
    entry = F.first("n_players").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.select(
        "step", "n_players",
        F.when(previous > 0, F.col("n_players") / previous).cast("double").alias("rate_from_previous"),
        F.when(entry > 0, F.col("n_players") / entry).cast("double").alias("rate_from_entry"))


def games_finished(states: DataFrame, spec: PathSpec) -> DataFrame:
    """Players per number of finished games."""
    done = F.least(F.floor(F.col("state") / F.lit(spec.n_steps)), F.lit(spec.max_games)).cast("int")
    return states.groupBy(done.alias("games_finished")).agg(F.count(F.lit(1)).alias("n_players"))


def reach_text(df: DataFrame, col: str = "reach") -> DataFrame:
    """Replace an array column by its ``[a,b,...]`` text."""
    return df.withColumn(col, array_text(F.col(col)))


__all__ = ["PathSpec", "PathSpecError", "load_path_spec", "step_lookup", "fold_paths", "final_states",
           "path_depths", "game_depths", "reach_vectors", "merge_reach_vectors", "step_totals",
           "reach_text", "advance", "spec_checks", "load_valid_specs", "depths_by_spec", "step_totals_by",
           "depth_distribution", "conversion", "games_finished", "step_times", "step_waits"]


def spec_checks(specs: DataFrame) -> DataFrame:
    """One row per path of a ``funnel_specs`` table: its size, whether it is usable, and why not.

    The checks are those of ``PathSpec``, in the same order: a code used twice, a cancel
    that does not roll back below the depth it undoes, no step codes, steps not numbered
    0, 1, ... without gaps, more steps than slots per game, more than 1000 codes.
    """
    step = F.when(F.col("cancel_to").isNull(), F.col("step"))
    bad_cancel = F.col("cancel_to").isNotNull() & ~((F.col("cancel_to") >= 0) & (F.col("cancel_to") < F.col("step")))
    per = specs.groupBy("funnel_id").agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.count_distinct("logtype").alias("n_distinct"),
        F.count_distinct(step).alias("n_steps"),
        F.min(step).alias("lo"), F.max(step).alias("hi"),
        F.max(bad_cancel.cast("int")).alias("bad_cancel"))
    reason = (F.when(F.col("n_distinct") < F.col("n_codes"), F.lit("an event code is used twice"))
              .when(F.col("bad_cancel") == 1, F.lit("a cancel code does not roll back below the depth it undoes"))
              .when(F.col("n_steps") == 0, F.lit("no step codes"))
              .when((F.col("lo") != 0) | (F.col("hi") != F.col("n_steps") - 1), F.lit("steps are not numbered 0, 1, ... without gaps"))
              .when(F.col("n_steps") > SLOTS_PER_GAME, F.lit("more steps than slots per game"))
              .when(F.col("n_codes") > MAX_CODES, F.lit(f"more than {MAX_CODES} codes")))
    return per.select("funnel_id", F.col("n_codes").cast("bigint"), F.col("n_steps").cast("bigint"),
                      reason.isNull().alias("valid"), reason.alias("reason"))


def load_valid_specs(specs: DataFrame, max_games: int = 1) -> dict:
    """Every path of a ``funnel_specs`` table that ``spec_checks`` finds usable, by name."""
    usable = spec_checks(specs).where("valid").select("funnel_id")
    grouped: dict[str, list] = {}
    for name, *row in specs.join(usable, "funnel_id", "left_semi").select("funnel_id", "logtype", "step", "cancel_to").collect():
        grouped.setdefault(name, []).append(row)
    return {name: PathSpec.from_rows(rows, max_games) for name, rows in sorted(grouped.items())}


def depths_by_spec(rows: DataFrame, specs: dict, chunk_ms: int | None = DEFAULT_CHUNK_MS,
                   player_col: str = "player_uid", **cols) -> DataFrame:
    """Final single-game depth of every player under each path of ``specs``, in one pass."""
    if not specs:
        raise PathSpecError("no usable path")
    columns = {f"s{i}": specs[name].with_games(1) for i, name in enumerate(specs)}
    depths = fold_paths(rows, columns, chunk_ms, (player_col,), **cols)
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("funnel_id"), F.col(c).cast("int").alias("depth"))
                                for name, c in zip(specs, columns)]))
    return depths.select(player_col, pairs.alias("p")).select("p.funnel_id", player_col, "p.depth")


def step_times(rows: DataFrame, spec: PathSpec, chunk_ms: int = DEFAULT_CHUNK_MS, player_col: str = "player_uid",
               time_col: str = "time_ms", id_col: str = "log_id", code_col: str = "logtype") -> DataFrame:
    """Each player's final single-game ``depth`` and when each step was last reached (``times``).

    Like the chunked fold of ``final_states``, with the times that a chunk sets for each state
    it may start from.  Entries of ``times`` from ``depth`` on mean nothing.
    """
    rows = rows.withColumn(time_col, epoch_ms(rows, time_col))
    unset = F.array_repeat(F.lit(None).cast("bigint"), spec.n_steps)

    def at(depth, times):
        return F.struct(depth.cast("int").alias("depth"), times.alias("times"))

    def after(state, e):
        depth = advance(state["depth"], e["step"], e["back_to"], e["up_to"], spec.n_steps, 1)
        raised = F.transform(state["times"], lambda t, i: F.when(i == state["depth"], e["t"]).otherwise(t))
        return at(depth, F.when(depth > state["depth"], raised).otherwise(state["times"]))

    chunk = F.floor(F.col(time_col) / F.lit(chunk_ms))
    chunks = rows.groupBy(player_col, chunk.alias("_chunk")).agg(_gathered_events([spec], time_col, id_col, code_col).alias("events"))
    chunks = chunks.withColumn("parts", F.zip_with("events", _roles("events", spec), lambda e, r: F.struct(e["t"].alias("t"), r["step"].alias("step"), r["back_to"].alias("back_to"), r["up_to"].alias("up_to"))))
    ends = F.transform(F.sequence(F.lit(0), F.lit(spec.n_steps)), lambda s: F.aggregate("parts", at(s, unset), after))
    entry = F.when(F.size("events") > 0, F.struct(F.col("_chunk").alias("c"), ends.alias("ends")))
    players = chunks.select(player_col, entry.alias("v")).groupBy(player_col).agg(F.sort_array(F.collect_list("v")).alias("chunks"))

    def through(state, c):
        end = F.element_at(c["ends"], state["depth"] + 1)
        return at(end["depth"], F.zip_with(end["times"], state["times"], lambda new, old: F.coalesce(new, old)))

    return players.select(player_col, F.aggregate("chunks", at(F.lit(0), unset), through).alias("s")).select(player_col, "s.*")


def step_waits(times: DataFrame, spec: PathSpec) -> DataFrame:
    """Per step after the first: players holding it, and the median and 90th percentile of their wait for it."""
    waits = times.where("depth >= 2").select(F.explode(F.sequence(F.lit(1), F.col("depth") - 1)).alias("step"), "times").select(
        "step", (F.get("times", F.col("step")) - F.get("times", F.col("step") - 1)).alias("wait"))
    steps = times.sparkSession.range(1, spec.n_steps).select(F.col("id").cast("int").alias("step"))
    counts = waits.groupBy("step").agg(F.count(F.lit(1)).alias("n_players"))
    return (steps.join(counts, "step", "left")
            .join(exact_quantile(waits, ["step"], "wait", 0.5, "median_ms"), "step", "left")
            .join(exact_quantile(waits, ["step"], "wait", 0.9, "p90_ms"), "step", "left")
            .select("step", F.coalesce("n_players", F.lit(0)).alias("n_players"), "median_ms", "p90_ms"))
