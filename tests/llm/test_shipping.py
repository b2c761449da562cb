"""Code serialized with a task must load on executors that don't have this library installed."""

import re

import pytest
from pyspark import cloudpickle

from landfall.llm import chunks, linear_chain, quality, rans, tokenizer, toxicity

CLASSES = [quality.QualityModel, toxicity.ToxicityModel, tokenizer.DocumentEncoder]


@pytest.mark.parametrize("code", [*CLASSES, chunks, linear_chain, rans])
def test_pickled_task_code_references_no_landfall_modules_outside_llm(code):
    assert not re.findall(rb"landfall\.(?!llm)\w+", cloudpickle.dumps(code))
