"""Readers for message logs, record streams and lookup inputs."""
