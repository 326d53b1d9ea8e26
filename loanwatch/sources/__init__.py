"""Readers of the raw feeds and the stage-table store."""

from loanwatch.sources.tables import InputTables, read_table
from loanwatch.sources.stage import Workspace
