"""Render conversations for training using a small sandboxed template language."""
