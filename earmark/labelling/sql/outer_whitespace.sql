-- A regular expression for the white space at either end of a text.
'^' || {{whitespace_class}} || '+|' || {{whitespace_class}} || '+$'
