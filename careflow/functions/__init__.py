"""Column expressions shared by the analyses; all run inside Spark's codegen."""

from careflow.functions.columns import *
