"""The feature matrix: one wide numeric row per applicant, before any imputation."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from riskloom.operators.aggregate import collect_distinct_values, aggregate_by_key
from riskloom.operators.columns import stack_tables
from riskloom.operators.encode import (
    MISSING_LEVEL,
    Levels,
    one_hot_encode_flags,
    fit_flag_states,
    fit_levels,
    one_hot_encode,
)
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.joins import join_aggregates, require_unique_key
from riskloom.plans import history
from riskloom.plans.applications import (
    ROW_INDEX,
    build_application_features,
    select_categories_to_encode,
    filter_eligible,
    fit_flag_codes,
    application_feature_exprs,
)
from riskloom.session import map_concurrently, run_concurrently, get_shuffle_partitions
from riskloom.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES, KEY, LABEL
from riskloom.sources.workspace import materialize

Tables = Mapping[str, DataFrame]

LABELLED_TABLE = APPLICATION_TABLES["train"]
UNLABELLED_TABLE = APPLICATION_TABLES["test"]

# Feature blocks that can treat missing values as a separate category. By default, only the history blocks do.
HISTORY_BLOCKS = ("bureau", "previous", "pos_cash", "installments", "credit_card")
BLOCKS = ("applications", *HISTORY_BLOCKS)

_ORIGIN = "_origin"


@dataclass(frozen=True)
class Encoding:
    """Fitted encoding state that determines the matrix columns. Levels and flag states are per table; codes are shared."""

    levels: Mapping[str, Levels]
    codes: Levels
    card_flag_states: Mapping[str, Levels] = field(default_factory=dict)
    nan_as_category: Sequence[str] = HISTORY_BLOCKS


def _get_application_tables(tables: Tables) -> Tables:
    return {
        name: tables[name]
        for name in (LABELLED_TABLE, UNLABELLED_TABLE)
        if name in tables
    }


def fit_encoding(
    tables: Tables, nan_as_category: Collection[str] = HISTORY_BLOCKS
) -> Encoding:
    """Fit all category levels and flag codes, and fail if an application table has duplicate keys."""
    if unknown_blocks := set(nan_as_category) - set(BLOCKS):
        raise ValueError(
            f"Unknown block {min(unknown_blocks)!r}; choose from {', '.join(BLOCKS)}"
        )
    sources = {name: tables[name] for name in HISTORY_TABLES}
    sources |= {
        name: select_categories_to_encode(table)
        for name, table in _get_application_tables(tables).items()
    }
    levels, codes, *_ = run_concurrently(
        tables[LABELLED_TABLE].sparkSession,
        lambda: fit_levels(sources),
        lambda: fit_flag_codes(tables[LABELLED_TABLE]),
        *(
            partial(require_unique_key, table, KEY, name)
            for name, table in _get_application_tables(tables).items()
        ),
    )
    return Encoding(levels, codes, nan_as_category=tuple(nan_as_category))


def build_history_blocks(
    tables: Tables, encoding: Encoding, rescan_keys: bool = False
) -> list[FeatureTable]:
    """Build the five history blocks, including categorical features. ``rescan_keys`` scans keys twice to shuffle less."""

    def build_block(
        name: str, build_features: Callable[..., FeatureTable], *sources: str
    ) -> FeatureTable:
        levels = (encoding.levels[source] for source in sources)
        return build_features(
            *map(tables.get, sources),
            *levels,
            nan_as_category=name in encoding.nan_as_category,
        )

    versions = collect_distinct_values(
        tables["installments_payments"], history.PLAN_VERSION
    )
    return [
        build_block(
            "bureau",
            partial(history.bureau_features, rescan_keys=rescan_keys),
            "bureau",
            "bureau_balance",
        ),
        build_block(
            "previous", history.previous_application_features, "previous_application"
        ),
        build_block("pos_cash", history.pos_cash_features, "pos_cash_balance"),
        build_block(
            "installments",
            partial(history.installment_features, versions=versions),
            "installments_payments",
        ),
        build_block("credit_card", history.credit_card_features, "credit_card_balance"),
    ]


def _build_spine(
    applications: DataFrame,
    encoding: Encoding,
    levels_of: str,
    rescan_keys: bool = False,
) -> FeatureMatrix:
    """Build the application-level features, partitioning by key before one-hot encoding widens the rows.

    The partition count is fixed because the rows are small at shuffle time but expensive in every downstream step.
    """
    id_columns = (
        [KEY, ROW_INDEX, LABEL] if LABEL in applications.columns else [KEY, ROW_INDEX]
    )
    levels = encoding.levels[levels_of]
    num_partitions = get_shuffle_partitions(applications.sparkSession)
    table = build_application_features(
        applications, encoding.codes, levels, num_partitions, rescan_keys
    )
    return one_hot_encode(
        table, levels, "applications" in encoding.nan_as_category
    ).packed(*id_columns)


def _card_flag_aggs(encoding: Encoding) -> dict[str, str]:
    levels = encoding.levels["credit_card_balance"]
    return history.card_status_aggs(
        levels, ("min", "max"), "credit_card" in encoding.nan_as_category
    )


def _join_history(
    spine: FeatureMatrix, blocks: Iterable[FeatureTable]
) -> FeatureMatrix:
    """Join the blocks to the spine. All are unique and partitioned by key, so no duplicate check or shuffle is needed."""
    return reduce(
        lambda matrix, block: matrix.attach(block.packed(KEY), KEY), blocks, spine
    )


def build_feature_matrices(
    tables: Tables, nan_as_category: Collection[str] = HISTORY_BLOCKS
) -> tuple[dict[str, FeatureMatrix], Encoding]:
    """Build feature matrices for the labelled applications and, if present, the unlabelled ones.

    Each matrix is one-hot encoded with its own levels, but both use the flag codes of the labelled table. The minimum
    and maximum of a card indicator are boolean flags; if any applicant has no card, each flag is one-hot encoded as
    false, true or missing. ``nan_as_category`` names the ``BLOCKS`` that treat missing values as a level.
    """
    spark = tables[LABELLED_TABLE].sparkSession
    table_names = list(_get_application_tables(tables))
    encoding = fit_encoding(tables, nan_as_category)
    blocks, *spines = run_concurrently(
        spark,
        lambda: build_history_blocks(tables, encoding, rescan_keys=True),
        # The history joins reuse the sort from the row index join, unless two tables are unioned in between.
        *(
            partial(
                _build_spine,
                tables[name],
                encoding,
                name,
                rescan_keys=len(table_names) == 1,
            )
            for name in table_names
        ),
    )
    # Union labelled and unlabelled applicants before joining, so that each history table is aggregated once.
    all_applicants = stack_tables(
        {name: spine.frame for name, spine in zip(table_names, spines)}, _ORIGIN
    )
    joined = _join_history(FeatureMatrix(all_applicants, features=()), blocks)
    joined_df = materialize(joined.frame)
    matrices = {
        name: FeatureMatrix(
            joined_df.where(joined_df[_ORIGIN] == name),
            spine.features + joined.features,
            spine.indicators,
        )
        for name, spine in zip(table_names, spines)
    }
    card_flags = list(_card_flag_aggs(encoding))
    flag_states = dict(
        zip(
            table_names,
            map_concurrently(
                spark,
                lambda name: fit_flag_states(matrices[name], card_flags),
                table_names,
            ),
        )
    )
    encoded_matrices = {
        name: one_hot_encode_flags(matrix, flag_states[name])
        for name, matrix in matrices.items()
    }
    return encoded_matrices, replace(encoding, card_flag_states=flag_states)


def _unexpanded_feature_names(tables: Tables, encoding: Encoding) -> list[str]:
    """Return the labelled matrix's feature names before card flags are one-hot encoded. Reads no rows."""
    empty_tables = {name: table.limit(0) for name, table in tables.items()}
    applications = empty_tables[LABELLED_TABLE]
    levels = encoding.levels[LABELLED_TABLE]
    names = [*map(str.upper, application_feature_exprs(applications))]
    names += one_hot_encode(
        FeatureTable(applications), levels, "applications" in encoding.nan_as_category
    ).features
    return names + [
        name
        for block in build_history_blocks(empty_tables, encoding)
        for name in block.features
    ]


def drop_missing_level_features(
    tables: Tables, matrix: FeatureMatrix, encoding: Encoding
) -> FeatureMatrix:
    """Drop all features of the missing-value level from a labelled matrix built with ``encoding``.

    That level only adds features, so dropping them avoids a rebuild. If a level in the data has the same name, one
    feature counts both, and the matrix is rebuilt instead.
    """
    levels = (
        level
        for columns in encoding.levels.values()
        for values in columns.values()
        for level in values
    )
    if MISSING_LEVEL.upper() in map(str.upper, levels):
        return build_feature_matrices(tables, ())[0][LABELLED_TABLE]
    base_features = _unexpanded_feature_names(
        tables, replace(encoding, nan_as_category=())
    )
    features_to_drop = set(_unexpanded_feature_names(tables, encoding)).difference(
        base_features
    )
    flag_states = encoding.card_flag_states[LABELLED_TABLE]
    return matrix.without(
        features_to_drop
        | {
            f"{flag}_{state}"
            for flag in features_to_drop
            for state in flag_states.get(flag, ())
        }
    )


def feature_names(
    tables: Tables, nan_as_category: Collection[str] = HISTORY_BLOCKS
) -> list[str]:
    """Return the labelled matrix's feature names without building it. Reads only key and categorical columns."""
    encoding = fit_encoding(tables, nan_as_category)
    applications = tables[LABELLED_TABLE]
    flag_aggs = _card_flag_aggs(encoding)
    names = [
        name
        for name in _unexpanded_feature_names(tables, encoding)
        if name not in flag_aggs
    ]
    if flag_aggs:
        cards = aggregate_by_key(tables["credit_card_balance"], KEY, flag_aggs)
        flag_matrix = replace(
            cards,
            frame=join_aggregates(
                filter_eligible(applications).select(KEY), cards.frame, KEY
            ),
        ).packed()
        names += one_hot_encode_flags(
            flag_matrix, fit_flag_states(flag_matrix, list(flag_aggs))
        ).features
    return names


def category_feature_names(tables: Tables, matrix: FeatureMatrix) -> list[str]:
    """Return the names of the labelled matrix's features that are derived from category levels."""
    numeric_features = set(
        _unexpanded_feature_names(tables, Encoding(dict.fromkeys(tables, {}), {}))
    )
    return [name for name in matrix.features if name not in numeric_features]


def build_inference_matrix(
    applications: DataFrame, history_tables: Tables, encoding: Encoding
) -> FeatureMatrix:
    """Build a matrix for new applications with exactly the labelled matrix's features, without refitting."""
    require_unique_key(applications, KEY, "the applications")
    spine = _build_spine(applications, encoding, LABELLED_TABLE)
    joined = _join_history(spine, build_history_blocks(history_tables, encoding))
    return one_hot_encode_flags(joined, encoding.card_flag_states[LABELLED_TABLE])
