"""Tests that package dependencies follow the layer order."""

import re
from pathlib import Path

import pytest

import priceloom

LAYERS = [
    "functions",
    "runtime",
    "operators",
    "learning",
    "shop",
    "sources",
    "plans",
    "streaming",
]


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_higher_layers(layer):
    higher_layers = {*LAYERS[LAYERS.index(layer) + 1 :], "llm"}
    for module in Path(priceloom.__file__).with_name(layer).glob("*.py"):
        imported_layers = set(
            re.findall(r"^from priceloom\.(\w+)", module.read_text(), re.MULTILINE)
        )
        assert not imported_layers & higher_layers, module.name
