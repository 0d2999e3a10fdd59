"""DuckDB SQL fragments shared by the ``..._SQL`` statements."""

CHANNEL_COLUMNS_SQL = ", ".join(f"channels[{idx + 1}] AS ch{idx}" for idx in range(24))

SCORABLE_CTE = """scorable AS (
    SELECT * REPLACE (channels[1:24] AS channels) FROM eeg_samples
    WHERE len([x FOR x IN channels[1:24] IF isfinite(x)]) = 24
)"""

USABLE_CTE = f"""{SCORABLE_CTE},
usable AS (SELECT * FROM scorable WHERE split IN ('train', 'eval') AND isfinite(age)),
channel_values AS (
    SELECT * EXCLUDE (channels), unnest(range(24))::INT AS channel_idx,
           unnest(channels) + 0 AS value
    FROM usable
)"""

PREDICTION_ERRORS_CTE = """judged AS (
    SELECT DISTINCT *, prediction - label AS error FROM scored_samples
    WHERE isfinite(label) AND isfinite(prediction)
)"""

LATEST_UPLOADS_CTE = """latest_uploads AS (
    SELECT * FROM file_uploads
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""

_DECIMAL_PATTERN = r"[ \t\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*"


def _parse_number_sql(text_expr: str) -> str:
    cast_expr = f"try_cast(trim({text_expr}, ' ' || chr(9) || chr(13)) AS DOUBLE)"
    return f"if(regexp_full_match({text_expr}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def build_parsing_ctes(table: str) -> str:
    """Build the ``files``, ``data_lines``, ``sound_lines`` and ``samples`` CTEs over ``table``."""
    return rf"""files AS (
    SELECT *, split_part(path, '/', 1) AS split,
           string_split(rtrim(coalesce(content, ''), chr(10)), chr(10)) AS lines,
           {_parse_number_sql("substr(split_part(content, chr(10), 1), 9)")} AS age
    FROM {table} WHERE regexp_full_match(path, '(train|eval)/[^/]*\.csv')
),
data_lines AS (
    SELECT *, [{_parse_number_sql("field")} FOR field IN string_split(line, ',')[1:24]] AS channels
    FROM (SELECT * EXCLUDE (content, lines), unnest(lines[4:]) AS line,
                 unnest(range(len(lines) - 3)) AS sample_idx
          FROM files)
),
sound_lines AS (SELECT * FROM data_lines WHERE list_count(channels) = 24),
samples AS (SELECT * FROM sound_lines WHERE age IS NOT NULL)"""


def build_tree_leaves_cte(model: str) -> str:
    """Build the ``<model>_leaves`` CTE, which maps each input row to its leaf in each tree.

    Requires an ``inputs`` relation with ``id`` and ``channels`` columns.
    """
    return f"""{model}_nodes AS (SELECT * FROM tree_nodes WHERE model = '{model}'),
{model}_visits AS (
    SELECT id, channels, unnest((SELECT list(node_id) FROM {model}_nodes WHERE is_root)) AS node_id
    FROM inputs
    UNION ALL
    SELECT id, channels, if(channels[channel_idx + 1] <= threshold, left_id, right_id)
    FROM {model}_visits JOIN {model}_nodes USING (node_id)
    WHERE channel_idx BETWEEN 0 AND 23 AND threshold IS NOT NULL
),
{model}_leaves AS (
    SELECT id, node_id, leaf_age, class_counts FROM {model}_visits
    JOIN {model}_nodes USING (node_id) WHERE left_id IS NULL AND right_id IS NULL
)"""


FOREST_VOTES_CTE = f"""{build_tree_leaves_cte("forest_classifier")},
ballots AS (
    SELECT id, voters, unnest(range(len(class_counts))) AS class_idx,
           coalesce(unnest(class_counts), 0) / total AS share
    FROM (SELECT *, list_sum(class_counts) AS total, count(*) OVER (PARTITION BY id) AS voters
          FROM forest_classifier_leaves WHERE total > 0)
),
forest_votes AS (
    SELECT id, min(class_idx)::DOUBLE + 11 AS predicted_age, max(mean_share) AS probability
    FROM (SELECT id, class_idx, sum(share) / any_value(voters) AS mean_share
          FROM ballots GROUP BY id, class_idx
          QUALIFY mean_share >= max(mean_share) OVER (PARTITION BY id) - 1e-12)
    GROUP BY id
)"""

_WEIGHTED_CHANNELS_SQL = " + ".join(
    f"coalesce(class.weights[{idx}], 0) * channels[{idx}]" for idx in range(1, 25)
)

SOFTMAX_OUTCOMES_CTE = f"""class_scores AS (
    SELECT id, class.class_idx, class.intercept + {_WEIGHTED_CHANNELS_SQL} AS score
    FROM (SELECT *, unnest((SELECT list(w) FROM softmax_weights w)) AS class FROM inputs)
),
softmax_outcomes AS (
    SELECT id, first(class_idx ORDER BY score DESC, class_idx)::DOUBLE + 11 AS predicted_age,
           1 / sum(odds) AS probability, 11 + sum(odds * class_idx) / sum(odds) AS expected_age
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY id)) AS odds FROM class_scores)
    GROUP BY id
)"""
