"""Live alarm notices by the clock of arrival, from keyed state with timers.

A notice goes out at once and is never taken back: ``ALARM`` from the third alarm of an episode on, and
``RECOVER`` when its key has been quiet for long enough, without waiting for another alarm of the key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from alarmlake.operators.escalation import ALARM_KEY

# The state functions run in Python workers; ship their code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOTICES = ("syscode string, groupcode string, first_dim string, alarm_type string, episode_start long, "
           "status string, at_ts long, alarm_seq long, position int")


def _notices(quiet_us: int, raise_at: int):
    columns = [c.split()[0] for c in NOTICES.split(", ")]

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        out = []
        start, last, count, seen = state.get if state.exists else (None, None, 0, [])
        seen = list(seen)
        if state.hasTimedOut:
            out.append((*key, start, "RECOVER", last + quiet_us, None, count))
            state.remove()
        else:
            rows = pd.concat(list(batches))
            rows = rows[rows["alarm"]].sort_values(["arrived", "alarm_seq"])
            for arrived, seq in zip(rows["arrived"].tolist(), rows["alarm_seq"].tolist()):
                if seq in seen:  # an alarm delivered twice
                    continue
                if last is not None and arrived - last > quiet_us:
                    out.append((*key, start, "RECOVER", last + quiet_us, None, count))
                    start, count, seen = None, 0, []
                start = arrived if start is None else start
                last, count = max(arrived, last or arrived), count + 1
                seen.append(seq)
                if count >= raise_at:
                    out.append((*key, start, "ALARM", arrived, seq, count))
            if last is None:  # only ticks
                return
            state.update((start, last, count, seen))
            # the first whole millisecond after the quiet time; an episode may end behind the watermark
            state.setTimeoutTimestamp(max((last + quiet_us) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out, columns=columns).astype({"alarm_seq": "Int64"})

    return follow


def live_notices(alarms: DataFrame, clock: DataFrame, quiet_ms: int = 600_000, raise_at: int = 3,
                 disorder: str = "10 seconds") -> DataFrame:
    """Notices for a stream of alarms, as rows of NOTICES with times in microseconds.

    ``clock`` is a stream with a column ``now``, such as Spark's ``rate`` source: it lets time pass while
    no alarm arrives, and must not run ahead of the alarms. Alarms may be delivered up to ``disorder``
    after later ones. The numbers of an episode's alarms are kept until it ends.
    """
    rows = alarms.select(*ALARM_KEY, "alarm_seq", "arrival_ts", F.lit(True).alias("alarm"))
    # ticks stay in the stream up to the state, as a filter would take them away before they count as time
    ticks = clock.select(*[F.lit(None).cast("string").alias(c) for c in ALARM_KEY],
                         F.lit(0).cast("long").alias("alarm_seq"), F.col("now").alias("arrival_ts"), F.lit(False).alias("alarm"))
    timed = rows.unionByName(ticks).withWatermark("arrival_ts", disorder)
    return timed.select(*ALARM_KEY, "alarm_seq", "alarm", "arrival_ts", F.unix_micros("arrival_ts").alias("arrived")) \
                .groupBy(*ALARM_KEY).applyInPandasWithState(
        _notices(quiet_ms * 1000, raise_at), NOTICES, "start long, last long, count int, seen array<long>", "append",
        GroupStateTimeout.EventTimeTimeout)
