"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to whole tables with production settings.  Nothing else in the
package imports this subpackage.
"""
