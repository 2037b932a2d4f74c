from basketwise.cli import main

main()
