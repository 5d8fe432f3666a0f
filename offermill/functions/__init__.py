"""Native column expressions. None of them runs Python on executors."""
