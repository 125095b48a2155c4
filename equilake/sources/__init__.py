"""Readers for the lake's landed inputs."""
