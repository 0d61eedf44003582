"""Readers for raw tables, their JSON body columns, and folders of JSON files."""
