"""Interfaces, offline stubs and hosted API clients for the models that jobs call on executors."""
