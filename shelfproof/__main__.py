from shelfproof.cli import main

main()
