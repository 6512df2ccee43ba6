"""Column expressions for the path state machine.

A path has ``n`` ordered steps, each reached by one or more event codes, and optional
cancel codes that roll an unfinished path back.  With several games allowed, finishing
the last step closes the game and the next one starts from depth 0.

The whole state is one integer ``state = game * n + depth``: ``game`` counts finished games
and ``depth`` the steps done in the open game.  Advancing is then always ``state + 1`` (the
last step of a game lands on depth 0 of the next), and ``max_games * n`` is the final state
that ignores everything.

| event                           | condition                      | new state             |
| ------------------------------- | ------------------------------ | --------------------- |
| code of step ``s``              | ``depth == s``                 | ``state + 1``         |
| cancel ``(back_to, up_to)``     | ``back_to < depth <= up_to``   | ``game * n + back_to``|
| anything else, or final state   |                                | unchanged             |
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_roles(step_of: dict, back_to: dict, up_to: dict, code: Column) -> Column:
    """One lookup of ``code``: a struct of its ``step``, ``back_to`` and ``up_to``, or NULL when
    the code plays no part in the path."""
    items = []
    for c in sorted(set(step_of) | set(back_to)):
        role = F.struct(F.lit(step_of.get(c)).cast("int").alias("step"),
                        F.lit(back_to.get(c)).cast("int").alias("back_to"),
                        F.lit(up_to.get(c)).cast("int").alias("up_to"))
        items += [F.lit(int(c)).cast("bigint"), role]
    if not items:
        return F.lit(None).cast("struct<step:int,back_to:int,up_to:int>")
    return F.try_element_at(F.create_map(*items), code)


def advance(state: Column, step: Column, back_to: Column, up_to: Column,
            n_steps: int, max_games: int) -> Column:
    """One transition of the state machine for an event's step and cancel attributes."""
    n = F.lit(n_steps)
    depth = F.pmod(state, n)
    game_base = state - depth
    cancelled = F.when((depth > back_to) & (depth <= up_to), game_base + back_to).otherwise(state)
    stepped = F.when(depth == step, state + 1).otherwise(state)
    return (F.when(state >= F.lit(n_steps * max_games), state)
            .when(back_to.isNotNull(), cancelled)
            .when(step.isNotNull(), stepped)
            .otherwise(state))


def fold_events(events: Column, start: Column, n_steps: int, max_games: int) -> Column:
    """Fold a time-ordered array of event structs (``step``, ``back_to``, ``up_to``) from ``start``."""
    return F.aggregate(events, start,
                       lambda st, e: advance(st, e["step"], e["back_to"], e["up_to"], n_steps, max_games))


def game_depth(state: Column, game: Column, n_steps: int) -> Column:
    """Depth reached in 0-based ``game`` for a final state."""
    done = F.floor(state / F.lit(n_steps)).cast("int")
    return (F.when(game < done, F.lit(n_steps))
            .when(game == done, F.pmod(state, F.lit(n_steps)))
            .otherwise(F.lit(0)))


def reach_vector(state: Column, n_steps: int, slots_per_game: int, game_slots: int) -> Column:
    """Flags ``game * slots_per_game + step``: 1 where the step was reached in that game.

    Each game's block is ``depth`` ones followed by zeros, built with ``array_repeat``.
    """
    blocks = []
    for game in range(game_slots):
        depth = game_depth(state, F.lit(game), n_steps)
        blocks += [F.array_repeat(F.lit(1).cast("bigint"), depth),
                   F.array_repeat(F.lit(0).cast("bigint"), F.lit(slots_per_game) - depth)]
    return F.concat(*blocks)


def array_text(values: Column) -> Column:
    """An array rendered as ``[a,b,...]``."""
    return F.concat(F.lit("["), F.array_join(F.transform(values, lambda v: v.cast("string")), ","),
                    F.lit("]"))
