"""Test data builders and NumPy reference implementations of the models."""

from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from priceloom.learning.model import PriceModel
from priceloom.learning.network import WEIGHT_COUNT
from priceloom.schemas import EXAMPLE_COLUMNS, TABLES

NOW = datetime(2025, 7, 1)
DAY = timedelta(days=1)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    for name in TABLES:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def make_product(product_id: int, **overrides) -> dict:
    defaults = {
        "user_id": 1,
        "initial_price": 20.0,
        "cost_price": 10.0,
        "current_price": 99.0,
    }
    return {"product_id": product_id, **defaults, **overrides}


def order(
    order_id: int,
    product_id: int | None,
    order_time: datetime | None = NOW - DAY,
    **overrides,
) -> dict:
    defaults = {
        "inventory_rate": 0.5,
        "product_score": "4",
        "vendor_score": "4",
        "effect_time_left": 0.5,
    }
    ids = {"order_id": order_id, "product_id": product_id}
    return {
        **ids,
        "order_time": order_time,
        "logged_at": order_time or NOW,
        **defaults,
        **overrides,
    }


def make_promotion(
    promotion_id: int,
    product_id: int,
    min_price,
    max_price,
    start=NOW - DAY,
    end=NOW + DAY,
) -> dict:
    values = (promotion_id, product_id, max_price, min_price, start, end)
    return dict(zip(TABLES["promotions"].names, values, strict=True))


def make_price_update(
    update_id: int, product_id: int, price: float | None, sent_at: datetime = NOW
) -> dict:
    return {
        "update_id": update_id,
        "product_id": product_id,
        "new_price": price,
        "sent_at": sent_at,
    }


def make_saved_model(
    model: PriceModel, model_key: str = "0000", model_version: int = 1
) -> dict:
    return {"model_key": model_key, "model_version": model_version, **asdict(model)}


def make_list_price_model() -> PriceModel:
    """Build a network that returns its first feature unchanged, including negative values."""
    model = PriceModel.from_vectors(np.zeros(7), np.ones(7), np.zeros(WEIGHT_COUNT))
    model.w1[0][:2] = model.w3[:2] = [1.0, -1.0]
    model.w2[0][0] = model.w2[1][1] = 1.0
    return model


def random_model(seed: int) -> PriceModel:
    means = np.array([25, 0.5, 0.7, 0.8, 0.5, 18, 25])
    scales = np.array([10, 0.3, 0.2, 0.2, 0.3, 8, 12])
    return PriceModel.from_vectors(
        means, scales, np.random.default_rng(seed).normal(0, 0.3, WEIGHT_COUNT)
    )


def compute_network_output(model: dict, features: np.ndarray) -> np.ndarray:
    standardized = (features - model["feature_means"]) / model["feature_scales"]
    hidden1 = np.maximum(standardized @ np.array(model["w1"]) + model["b1"], 0)
    hidden2 = np.maximum(hidden1 @ np.array(model["w2"]) + model["b2"], 0)
    return (hidden2 @ model["w3"] + model["b3"]) * model["label_scale"] + model[
        "label_mean"
    ]


def to_example_matrix(rows: list[dict]) -> np.ndarray:
    """Return a matrix of six features and the label, dropping rows with null or non-finite values."""
    values = np.array(
        [[row[name] for name in EXAMPLE_COLUMNS] for row in rows], dtype=float
    ).reshape(-1, 7)
    return values[np.isfinite(values).all(axis=1)]


def compute_network_mse(model: dict, examples: np.ndarray) -> float:
    """Return the network's mean squared error on the original price scale."""
    return float(
        np.mean(
            (compute_network_output(model, examples[:, :-1]) - examples[:, -1]) ** 2
        )
    )


def compute_linear_mse(train: np.ndarray, test: np.ndarray) -> float:
    """Return the test MSE of a least-squares linear baseline on the original price scale."""
    coefficients = np.linalg.lstsq(
        np.c_[train[:, :-1], np.ones(len(train))], train[:, -1]
    )[0]
    return float(
        np.mean(
            (np.c_[test[:, :-1], np.ones(len(test))] @ coefficients - test[:, -1]) ** 2
        )
    )
