"""Readers: raw feed tables, stored API page responses and live paged APIs."""
