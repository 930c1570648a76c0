"""Command registration. Each command maps its CLI options to a job's arguments and returns the job's result."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from changelake.cli.arguments import OptionAdder

Command = Callable[[SparkSession, Namespace], object]


class CheckFailedError(RuntimeError):
    """Raised when a check fails and the scheduler should trigger an alert."""


class CommandRegistry:
    """Decorator that registers a module's commands and their options."""

    def __init__(self) -> None:
        self.by_name: dict[str, tuple[Command, tuple[OptionAdder, ...]]] = {}

    def __call__(self, *options: OptionAdder) -> Callable[[Command], Command]:
        """Register a function as a command of the same name, replacing underscores with hyphens."""

        def register(handler: Command) -> Command:
            self.by_name[handler.__name__.replace("_", "-")] = (handler, options)
            return handler

        return register
