"""The traffic table for analysts: phone numbers replaced by tokens.

A number's token is its HMAC-SHA256 under a secret, cut to 128 bits. Equal
numbers get equal tokens, so a subscriber's records stay linked, while nobody
without the secret can test a guess, although there are few enough phone
numbers to try them all.

The secret must not leak through Spark either. A literal in an expression shows
in plans, in error messages and in the event log. So tokens are made by a
vectorised Python function that carries the secret within itself.
"""

from __future__ import annotations

import hmac
import os
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.schemas import TRAFFIC_COLUMNS
from switchyard.session import work_dir
from switchyard.sources.tables import read_table

#: Environment variable of the submitting process that holds the secret.
SECRET_VARIABLE = "SWITCHYARD_PSEUDONYM_SECRET"
TOKEN_HEX_DIGITS = 32


def token_function(secret: str):
    """A column function from a number to its token; null stays null."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    keyed = secret.encode()

    @F.arrow_udf("string")
    def token(numbers: pa.Array) -> pa.Array:
        distinct = numbers.dictionary_encode()
        start = hmac.new(keyed, digestmod="sha256")

        def of(number: int) -> str:
            state = start.copy()
            state.update(str(number).encode())
            return state.hexdigest()[:TOKEN_HEX_DIGITS]

        tokens = pa.array([of(number) for number in distinct.dictionary.to_pylist()], pa.string())
        return tokens.take(distinct.indices)

    return token


def pseudonymise(traffic: DataFrame, secret: str) -> DataFrame:
    """The traffic table with ``caller_token`` and ``callee_token`` in place of the two numbers."""
    token = token_function(secret)
    tokens = {"caller_msisdn": token("caller_msisdn").alias("caller_token"),
              "callee_msisdn": token("callee_msisdn").alias("callee_token")}
    return traffic.select(*(tokens.get(name, F.col(name)) for name in TRAFFIC_COLUMNS))


def traffic_pseudonymised_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pseudonymised traffic table and read it back.

    The secret comes from the environment. Without one the export gets a secret
    of its own that is then forgotten, so its tokens match no other export's.
    """
    secret = os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    path = f"{work_dir(spark, 'pseudonymised')}/traffic"
    pseudonymise(read_table(spark, data_dir, "sub_traffic"), secret).write.parquet(path)
    return spark.read.parquet(path)
