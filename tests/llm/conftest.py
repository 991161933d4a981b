import pytest

from pricelake.llm.corpus import BROADCAST_ROWS_SETTING
from pricelake.llm.queries import TOKENIZER
from pricelake.llm.tokenizer import resolve_tokenizer_path
from pricelake.session import scoped_settings


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(spark, request):
    """Run a test twice: with key tables broadcast, and with broadcasting disabled to force shuffle joins."""
    no_broadcast_settings = {
        BROADCAST_ROWS_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with scoped_settings(
        spark, no_broadcast_settings if request.param == "shuffled" else {}
    ):
        yield
