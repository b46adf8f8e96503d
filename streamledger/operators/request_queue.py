"""Apply an ordered queue of mixed offset store requests without processing it sequentially.

Each request sees the effects of earlier ones, but no task needs a topic's full history, because
these postconditions hold whether or not the request succeeded:

* after ``register`` the topic exists, and after ``delete_topic`` it does not;
* after ``add`` under an existing topic the range exists, and after ``delete_range`` it does not.

The state before a request therefore follows from the latest such request preceding it, computed
as a running maximum. Topics are resolved first, then range existence, then range values. The
initial store state is represented as requests with a null id, which sort before all others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from streamledger.operators.nodes import union_nodes, get_range_nodes, get_topic_nodes
from streamledger.operators.requests import (
    ADD,
    DELETE_RANGE,
    DELETE_TOPIC,
    GET_RANGE,
    GET_TOPIC,
    MALFORMED,
    RANGE_EXISTS,
    REGISTER,
    REQUEST_COLUMNS,
    UNKNOWN_RANGE,
    UNKNOWN_TOPIC,
    UPDATE,
    StoreChange,
    is_kind,
    is_well_formed,
)
from streamledger.plans.folds import Aggregate, aggregate_exprs, max_agg, min_agg
from streamledger.plans.probes import HotKeys, find_hot_keys
from streamledger.plans.running import with_running_aggregates
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import explode_partitions
from streamledger.schemas import GROUP_PARTITION_KEY, GROUP_TOPIC_KEY, RANGE_COLUMNS

# Synthetic step that inserts a range if absent, derived from a stored range or a registration.
_SEED = "seed"

# Deleting a topic removes all its ranges, so ranges are keyed by topic generation.
_RANGE_GENERATION_KEY = [*GROUP_PARTITION_KEY, "cleared_at"]


def apply_requests(nodes: DataFrame, requests: DataFrame) -> StoreChange:
    """Apply requests of all kinds in ``request_id`` order.

    Successful reads return their results in the outcome columns ``read_count``, ``read_from`` and
    ``read_until``.
    """
    hot = find_hot_keys(requests, GROUP_TOPIC_KEY)
    requests = requests.select(*REQUEST_COLUMNS).distinct()
    topic_steps = materialize(
        _resolve_topic_steps(nodes, requests.filter(is_well_formed()), hot)
    )
    range_steps = materialize(_resolve_range_steps(nodes, topic_steps, hot))
    outcomes = (
        requests.filter(~is_well_formed())
        .withColumn("reason", lit(MALFORMED))
        .unionByName(_topic_outcomes(topic_steps), allowMissingColumns=True)
        .unionByName(_range_outcomes(range_steps, hot), allowMissingColumns=True)
    )
    return StoreChange(_build_final_nodes(topic_steps, range_steps), outcomes)


def _topic_history_aggregates() -> dict[str, Aggregate]:
    registration = when(is_kind(REGISTER), struct("request_id", "partition_count"))
    return {
        "first_register": min_agg(registration),
        "last_register": max_agg(registration),
        "last_delete": max_agg(when(is_kind(DELETE_TOPIC), col("request_id"))),
    }


def _with_topic_state(history: DataFrame) -> DataFrame:
    """Reduce a topic's history to ``topic_count`` (null if the topic is absent) and ``cleared_at``.

    Deleting a topic that never existed does not remove its orphaned ranges. Deleting an already
    deleted topic can safely advance ``cleared_at``, since it has no ranges left.
    """
    deleted_at = col("last_delete")

    def is_deleted_after(registration_col: str) -> Column:
        registered_at = col(f"{registration_col}.request_id")
        return (
            col(registration_col).isNotNull()
            & deleted_at.isNotNull()
            & (registered_at.isNull() | (registered_at < deleted_at))
        )

    state_columns = {
        "topic_count": when(
            ~is_deleted_after("last_register"), col("last_register.partition_count")
        ),
        "cleared_at": when(is_deleted_after("first_register"), deleted_at),
    }
    return history.withColumns(state_columns).drop(*_topic_history_aggregates())


def _resolve_topic_steps(
    nodes: DataFrame, requests: DataFrame, hot: HotKeys
) -> DataFrame:
    """Annotate each request with the state of its topic just before it is applied."""
    stored_topics = get_topic_nodes(nodes).withColumn("request_kind", lit(REGISTER))
    steps = requests.unionByName(stored_topics, allowMissingColumns=True)
    history = with_running_aggregates(
        steps, GROUP_TOPIC_KEY, "request_id", _topic_history_aggregates(), hot=hot
    )
    return _with_topic_state(history)


def _resolve_range_steps(
    nodes: DataFrame, topic_steps: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return each range step with its rejection ``reason``, which is null if accepted."""
    registrations = topic_steps.filter(
        is_kind(REGISTER) & col("request_id").isNotNull()
    )
    seed_steps = (
        explode_partitions(registrations, col("partition_count"))
        .withColumns({bound: lit(0).cast("long") for bound in RANGE_COLUMNS})
        .unionByName(get_range_nodes(nodes), allowMissingColumns=True)
        .withColumn("request_kind", lit(_SEED))
    )
    steps = topic_steps.filter(
        is_kind(ADD, UPDATE, GET_RANGE, DELETE_RANGE)
    ).unionByName(seed_steps)

    is_create = is_kind(_SEED) | (is_kind(ADD) & col("topic_count").isNotNull())
    existence_update = when(
        is_create | is_kind(DELETE_RANGE),
        struct("request_id", is_create.alias("exists")),
    )
    already_exists = coalesce(col("decision.exists"), lit(False))
    reason = (
        when(is_create, when(already_exists, RANGE_EXISTS))
        .when(is_kind(ADD), UNKNOWN_TOPIC)
        .when(~already_exists, UNKNOWN_RANGE)
    )
    aggregates = {"decision": max_agg(existence_update)}
    return with_running_aggregates(
        steps, _RANGE_GENERATION_KEY, "request_id", aggregates, hot=hot
    ).select(*REQUEST_COLUMNS, "cleared_at", reason.alias("reason"))


def _range_write() -> Column:
    """Return the value written by an accepted step, or null for reads and rejected steps."""
    return when(
        col("reason").isNull() & ~is_kind(GET_RANGE),
        struct("request_id", is_kind(DELETE_RANGE).alias("deleted"), *RANGE_COLUMNS),
    )


def _topic_outcomes(topic_steps: DataFrame) -> DataFrame:
    partition_count = col("topic_count")
    return (
        topic_steps.filter(is_kind(REGISTER, GET_TOPIC, DELETE_TOPIC))
        .filter(col("request_id").isNotNull())
        .select(
            *REQUEST_COLUMNS,
            when(~is_kind(REGISTER) & partition_count.isNull(), UNKNOWN_TOPIC).alias(
                "reason"
            ),
            when(is_kind(GET_TOPIC), partition_count).alias("read_count"),
        )
    )


def _range_outcomes(range_steps: DataFrame, hot: HotKeys) -> DataFrame:
    read_result = when(is_kind(GET_RANGE) & col("reason").isNull(), col("written"))
    aggregates = {"written": max_agg(_range_write())}
    return (
        with_running_aggregates(
            range_steps, _RANGE_GENERATION_KEY, "request_id", aggregates, hot=hot
        )
        .filter(~is_kind(_SEED))
        .select(
            *REQUEST_COLUMNS,
            "reason",
            read_result["from_offset"].alias("read_from"),
            read_result["until_offset"].alias("read_until"),
        )
    )


def _build_final_nodes(topic_steps: DataFrame, range_steps: DataFrame) -> DataFrame:
    topics = _with_topic_state(
        topic_steps.groupBy(*GROUP_TOPIC_KEY).agg(
            *aggregate_exprs(_topic_history_aggregates())
        )
    ).withColumnsRenamed(
        {"topic_count": "partition_count", "cleared_at": "last_cleared_at"}
    )
    ranges = (
        range_steps.groupBy(*_RANGE_GENERATION_KEY)
        .agg(F.max(_range_write()).alias("written"))
        .filter(~col("written.deleted"))
        .join(topics, GROUP_TOPIC_KEY, "left")
        .filter(col("cleared_at").eqNullSafe(col("last_cleared_at")))
        .select(*GROUP_PARTITION_KEY, "written.*")
    )
    return union_nodes(topics.filter(col("partition_count").isNotNull()), ranges)
