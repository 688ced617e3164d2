"""DataFrame operators: ``DataFrame -> DataFrame`` steps that compose with ``transform``."""
