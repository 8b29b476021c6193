"""Column expressions shared by the jobs: parsing, money, day counts, periods."""

from marketlens.functions.columns import *
