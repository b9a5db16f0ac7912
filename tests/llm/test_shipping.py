import subprocess
import sys

from pyspark import cloudpickle

from quayside.llm.language import LanguageModel
from quayside.llm.quality import QualityModel
from quayside.llm.tokenizing import BatchEncoder
from quayside.llm.toxicity import ToxicityModel

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["quayside"] = None
pickle.load(sys.stdin.buffer)
"""


def test_models_unpickle_on_executors_without_package_installed():
    pickled = cloudpickle.dumps(
        [LanguageModel, QualityModel, ToxicityModel, BatchEncoder]
    )
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=pickled,
        check=True,
    )
