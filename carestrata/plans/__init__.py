"""Restartable jobs: sequences of operators and writes that can be interrupted and resumed at any point."""
