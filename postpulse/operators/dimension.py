"""Joins against small dimension tables (accounts, profiles).

No join is forced to broadcast: Spark does it while the table is below its own
size threshold, and else shuffles both sides and splits skewed keys.  Results
are therefore aggregated per team before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def account_teams(accounts: DataFrame) -> DataFrame:
    """The team codes of the account mapping, ready to semi-join on.

    No de-duplication: a semi join keeps a row once however many codes
    match, so a repeated code could not change the result, and skipping the
    ``distinct`` saves a shuffle.
    """
    return accounts.select("team").where(F.col("team").isNotNull())


def only_account_teams(df: DataFrame, accounts: DataFrame, column: str = "team") -> DataFrame:
    """Rows of ``df`` whose ``column`` is exactly an account's team code."""
    teams = account_teams(accounts).withColumnRenamed("team", "__team")
    return df.join(teams, df[column] == teams["__team"], "left_semi")


def normalized_team(team: Column) -> Column:
    """A team value without outer white space and in upper case: the account
    code it most likely means."""
    return F.upper(F.regexp_replace(team, r"(?U)^\s+|\s+$", ""))
