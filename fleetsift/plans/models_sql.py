"""DuckDB SQL for scoring with the saved models. Each query reads a table of `node`, `ts` and feature vector `x`."""

from fleetsift.plans.common_sql import each
from fleetsift.plans.features_sql import FEATURES, STANDARDIZED_FEATURES

NODE_VECTORS = f"SELECT node, ts, sample_index, [{each('$', FEATURES)}] AS x FROM ({STANDARDIZED_FEATURES})"


def _expected_path_length(k: str) -> str:
    return f"""CASE WHEN {k} <= 1 THEN 0 WHEN {k} = 2 THEN 1
                    ELSE 2 * (ln({k} - 1) + 0.5772156649) - 2 * ({k} - 1) / {k} END"""


def forest_scores(vectors: str) -> str:
    """Build the isolation forest scoring query. Trees trained on 256 rows have a maximum depth of 8."""
    traversal_sql = (
        "SELECT id, x, tree_id, 0 AS place, 0 AS depth FROM numbered, saved_trees"
    )
    for _ in range(8):
        traversal_sql = f"""
            SELECT id, x, tree_id, coalesce(if(x[feature + 1] <= cut, low, high), place) AS place,
                   depth + if(feature IS NULL, 0, 1) AS depth
            FROM ({traversal_sql}) JOIN vertices USING (tree_id, place)"""
    return f"""
        WITH vertices AS MATERIALIZED (
            SELECT tree_id, unnest(range(len(vertices))) AS place, unnest(vertices, recursive := true)
            FROM saved_trees),
        numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {vectors}),
        paths AS (
            SELECT id, avg(depth + {_expected_path_length("n_rows")}) AS mean_path
            FROM ({traversal_sql}) JOIN vertices USING (tree_id, place) GROUP BY id)
        SELECT node, ts, mean_path, pow(2, -mean_path / ({_expected_path_length("256")})) - 0.5 AS score
        FROM numbered JOIN paths USING (id)"""


def autoencoder_scores(vectors: str) -> str:
    """Build a query for each vector's reconstruction error under its node's latest autoencoder."""
    forward_sql = f"""
        SELECT node, ts, model_id, x, x AS h FROM {vectors}
        JOIN (SELECT * FROM saved_autoencoders
              QUALIFY row_number() OVER (PARTITION BY node ORDER BY saved_at DESC, model_id DESC) = 1) USING (node)
        WHERE layers IS NOT NULL AND input_width = 34"""
    for layer_index in range(1, 5):
        layer = f"layers[{layer_index}]"
        min_activation = "0" if layer_index < 4 else "'-infinity'::DOUBLE"
        unit_params = f"[list_append([w[j] FOR w IN {layer}.weights], b) FOR b, j IN {layer}.bias]"
        forward_sql = f"""
            SELECT node, ts, model_id, x,
                   [greatest(list_dot_product(list_append(h, 1), u), {min_activation}) FOR u IN units] AS h
            FROM ({forward_sql}) JOIN (SELECT model_id, {unit_params} AS units FROM saved_autoencoders) USING (model_id)"""
    return f"SELECT node, ts, model_id, pow(list_distance(x, h), 2) / 34 AS score FROM ({forward_sql})"


def svm_scores(vectors: str) -> str:
    """Build the one-class SVM scoring query, which sums weighted RBF kernel values over the saved support vectors."""
    return f"""
        SELECT node, ts, sum(alpha * exp(-gamma * pow(list_distance(x, coords), 2))) AS kernel_sum,
               max(rho) - kernel_sum AS score
        FROM {vectors}, saved_vectors GROUP BY node, ts"""


FOREST_SCORES = forest_scores(f"({NODE_VECTORS})")
AUTOENCODER_SCORES = autoencoder_scores(f"({NODE_VECTORS})")
SVM_SCORES = svm_scores(f"({NODE_VECTORS})")
SVM_OUTLIERS = f"SELECT * FROM ({SVM_SCORES}) WHERE score > 0"
