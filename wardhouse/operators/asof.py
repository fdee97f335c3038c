"""As-of joins that avoid a Cartesian product within each join key."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.temporal import epoch_seconds
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.ordered import build_ordered_groups, running_min


def as_of_join(
    df: DataFrame,
    candidates: DataFrame,
    *,
    key: str,
    at: str,
    candidate_at: str,
    candidate_id: str,
    direction: Literal["backward", "forward"],
    inclusive: bool,
    within_seconds: int,
) -> DataFrame:
    """Add ``match_id`` and ``gap_seconds`` for each row's nearest candidate with the same join key.

    The candidate must be before (``backward``) or after (``forward``) the row's timestamp and at
    most ``within_seconds`` away. Equal timestamps match only if ``inclusive``. Ties are broken by
    the smallest id. Both columns are null for unmatched rows.

    Rows and candidates are unioned into one timeline per key, where each row is matched to the
    closest preceding candidate in sort order. The cost is that of a sort, even for a skewed key.
    """
    sign = 1 if direction == "backward" else -1
    left_df = df.withColumns(
        {
            "_position": epoch_seconds(at) * sign,
            "_turn": F.lit(0),
            "_spread": F.xxhash64(*df.columns),
        }
    )
    position = epoch_seconds(candidate_at) * sign
    right_df = candidates.dropna(subset=[key, candidate_at]).select(
        key,
        position.alias("_position"),
        F.lit(-1 if inclusive else 1).alias("_turn"),
        F.xxhash64(candidate_id).alias("_spread"),
        F.struct((-position).alias("lead"), F.col(candidate_id).alias("id")).alias(
            "_offer"
        ),
    )
    timeline = build_ordered_groups(
        union_by_name([left_df, right_df]), [key], ["_position", "_turn", "_spread"]
    )
    matched = timeline.with_preceding(_nearest=running_min("_offer")).rows.filter(
        "_turn = 0"
    )

    gap = F.col("_position") + F.col("_nearest.lead")
    return matched.select(
        *df.columns,
        F.when(gap <= within_seconds, F.col("_nearest.id")).alias("match_id"),
        F.when(gap <= within_seconds, gap).alias("gap_seconds"),
    )
