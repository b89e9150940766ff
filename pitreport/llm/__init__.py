"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents (or web pages);
``queries`` applies them to a whole folder of tables.  Nothing outside this
package imports it.
"""
