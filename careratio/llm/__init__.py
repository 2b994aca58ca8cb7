"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (`doc_id`, `text`), pages or vectors. Reporting operators
read only their documented input columns and return their own schema. Operators that filter or
transform rows pass all other columns through, regardless of name. Nothing else in the library
depends on this package.
"""
