"""Injury risk and severity by road user and accident circumstances."""
