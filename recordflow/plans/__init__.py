"""Multi-step runs that chain sources and operators."""
